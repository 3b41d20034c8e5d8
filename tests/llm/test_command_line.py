from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from staywatch.llm.__main__ import JOBS, main
from staywatch.sources.storage import shared_folder
from tests.llm.corpora import collect_by_doc_id, documents


def test_job_writes_output_without_overwriting_and_cleans_up_work_dir(spark, folder):
    documents(spark, ["a", "b", "a"]).write.parquet(f"{folder}/documents.parquet")
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    initial_entries = set(shared_dir.iterdir())
    main(["exact-copies", folder, f"{folder}/groups"])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["mix", folder, f"{folder}/groups"])
    assert collect_by_doc_id(spark.read.parquet(f"{folder}/groups"), "keep_id") == {
        0: 2,
        1: 1,
        2: 2,
    }
    assert set(shared_dir.iterdir()) == initial_entries


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
