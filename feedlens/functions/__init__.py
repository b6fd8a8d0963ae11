"""Column helpers (UTC calendar arithmetic, hashing) and the statistics behind the tests."""
