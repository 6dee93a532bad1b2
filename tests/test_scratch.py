from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgermart.sources.scratch import (
    materialize,
    materialize_with_aggregates,
    scratch_scope,
)


def get_input_files(df: DataFrame) -> list[Path]:
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = get_input_files(materialize(spark.range(5)))
    assert files
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )


def test_materialize_with_aggregates_handles_empty_and_nonempty_input(spark):
    assert materialize_with_aggregates(spark.range(5), count("*"), F.max("id"))[1] == [
        5,
        4,
    ]
    assert materialize_with_aggregates(spark.range(0), count("*"), F.max("id"))[1] == [
        0,
        None,
    ]


def test_scratch_scope_cleans_up_only_its_own_files_on_failure(spark):
    before_scope_df = materialize(spark.range(5))
    with pytest.raises(OSError, match="made-up"), scratch_scope(spark):
        scoped_files = get_input_files(materialize(before_scope_df))
        assert all(file.exists() for file in scoped_files)
        raise OSError("made-up failure")
    after_scope_df = materialize(before_scope_df)

    assert scoped_files and not any(file.exists() for file in scoped_files)
    assert before_scope_df.count() == after_scope_df.count() == 5
