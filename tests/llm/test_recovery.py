"""Tests that files written directly by tasks are complete even if a worker crashes mid-write."""

import os
import subprocess
import sys
from pathlib import Path

from pyspark import TaskContext

from tests.llm.corpus import make_documents_df, sorted_rows, random_words, text_of
from tickbars.llm import files, token_files, warc
from tickbars.session import build_session


def write_with_worker_failures(folder: str) -> None:
    """Write token and WARC files twice: once normally, and once with each write task's first attempt killed."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": f"{folder}/scratch",
    }
    spark = build_session("local[2,3]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    docs_df = make_documents_df(
        spark, [(doc_id, text_of(random_words(doc_id, 30))) for doc_id in range(100)]
    )
    pages_df = docs_df.selectExpr(
        "doc_id AS page_id",
        "concat('https://site.example/', doc_id) AS url",
        "text AS html",
    )
    records_df = warc.build_page_records(pages_df).checkpoint()
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    create_file = files.create_file

    def crash_on_first_attempt(*args):
        file = create_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            file.write(b"half a record")
            file.flush()
            os._exit(1)
        return file

    for scenario, opener in {
        "calm": create_file,
        "disturbed": crash_on_first_attempt,
    }.items():
        token_files.create_file = warc.create_file = opener
        token_files.write_token_files(
            docs_df, f"{folder}/{scenario}/tokens", tokenizer_path, end_id=1
        )
        warc.write_warc_files(records_df, f"{folder}/{scenario}/warc")


def test_readers_ignore_partial_files_from_crashed_workers(spark, tmp_path):
    # Run in a subprocess because enabling task retries requires a separate Spark session.
    subprocess.run(
        [sys.executable, "-m", __name__, tmp_path],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=300,
    )
    readers = {
        "tokens": lambda path: token_files.read_token_files(spark, path),
        "warc": lambda path: warc.read_warc_files(warc.list_warc_files(spark, path)),
    }
    for file_format, read in readers.items():
        baseline_dir, retried_dir = (
            tmp_path / scenario / file_format for scenario in ("calm", "disturbed")
        )
        assert any(
            file.read_bytes() == b"half a record"
            for file in retried_dir.iterdir()
            if file.is_file()
        )
        expected = sorted_rows(read(str(baseline_dir)).collect())
        assert (
            len(expected) == 100
            and sorted_rows(read(str(retried_dir)).collect()) == expected
        )


if __name__ == "__main__":
    write_with_worker_failures(sys.argv[1])
