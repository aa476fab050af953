from __future__ import annotations

import pytest

from tests.support import read_table_rows
from twinsift.llm.__main__ import main


def test_writes_query_output_and_refuses_to_overwrite(spark, sample_dir, tmp_path):
    args = ["chat_examples", sample_dir, f"{tmp_path}/out"]
    main(args)
    roles = [role for _, _, role, _ in read_table_rows(sample_dir, "conversations")]
    assert spark.read.parquet(args[-1]).count() == roles.count("assistant")
    with pytest.raises(FileExistsError):
        main(args)
