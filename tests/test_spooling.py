import pytest

from forecourt.session import spooled
from forecourt.sources.folders import exists


def test_spooled_files_are_deleted_on_error(spark):
    with pytest.raises(KeyError), spooled(spark.range(5)) as df:
        files = df.inputFiles()
        assert df.count() == 5 and files
        raise KeyError
    assert not any(exists(spark, file) for file in files)
