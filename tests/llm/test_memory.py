import sys

import pytest

from tallyhouse.llm import memory
from tallyhouse.llm.corpus import stored
from tests.support import collect_sorted_rows


def test_releases_native_memory_on_supported_jvm(spark):
    version = spark._jvm.Runtime.version()
    if sys.platform != "linux" or (version.feature(), version.update()) < (17, 9):
        pytest.skip("This JVM cannot trim its native memory.")
    assert memory.release_freed_memory(spark)


def test_materializes_results_when_memory_trim_is_unsupported(spark, monkeypatch):
    monkeypatch.setattr(memory, "_DIAGNOSTICS", "no.such:type=Bean")
    assert not memory.release_freed_memory(spark)
    assert collect_sorted_rows(stored(spark.range(2), "numbers")) == [(0,), (1,)]
