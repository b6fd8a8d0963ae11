import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from helpers import documents, odd_rows, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(documents(spark, odd_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
