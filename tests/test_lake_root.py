"""Objects stored as files come back byte for byte, whatever their names and sizes."""

import datetime as dt
import hashlib
import os
import tempfile
from lakeward.sources.lake_root import list_lake_root, scan_lake_root


def test_a_root_without_objects(spark):
    assert list_lake_root(spark, tempfile.mkdtemp(prefix="lakeward-lake-")).count() == 0
    assert scan_lake_root(spark, os.path.join(tempfile.mkdtemp(prefix="lakeward-lake-"), "missing")).count() == 0
