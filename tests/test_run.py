"""End-to-end tests for the pipeline and CLI, covering resumption, failures and reruns."""

import pytest
from quayline.cli import main
from quayline.plans.ingest import RawStore
from quayline.plans.scheduled import ScheduledPipeline
from quayline.sinks.stored_table import StoredTable
from quayline.sources.queries import union_by_name
from tests.support import (
    assert_same_rows,
    inject_executor_failure,
    create_df,
    write_data_folder,
    zip_bytes,
)

YEAR_FILES = {
    "2024Atracacao.txt": b"IDAtracacao;CDTUP\n1;P1\n2;N/A\n",
    "2024TemposAtracacao.txt": b"IDAtracacao;TOperacao\n1;Valor Discrepante\n2;1,5\n",
    "2024Carga.txt": b"IDCarga;VLPesoCargaBruta\n10;7\n",
    "2024Carga_Conteinerizada.txt": b"IDCarga\n",
}
EXPECTED_LOADED_ROWS = [(1, "P1", None), (2, None, "1,5")]
FILES_WITH_OVERSIZED_VALUE = YEAR_FILES | {
    "2024Atracacao.txt": b"IDAtracacao;CDTUP\n1;" + b"x" * 51
}


def create_download_rows(files, download_id=1):
    return [{"download_id": download_id, "file_bytes": zip_bytes(files.items())}]


def test_change_log_is_idempotent_and_excludes_failed_runs(spark, tmp_path):
    revised_files = YEAR_FILES | {
        "2024Atracacao.txt": b"IDAtracacao;CDTUP\n1;P1\n1;P1\n"
    }
    pipeline = ScheduledPipeline(spark, str(tmp_path))
    for run_id, files in [
        (1, YEAR_FILES),
        (2, FILES_WITH_OVERSIZED_VALUE),
        (3, revised_files),
        (1, YEAR_FILES),
        (2, YEAR_FILES),
    ]:
        pipeline.run(
            f"run {run_id}",
            create_df(spark, "archive_downloads", create_download_rows(files, run_id)),
        )
    assert [reason is None for _, reason in pipeline.outcomes.all()] == [
        True,
        False,
        True,
    ]
    assert_same_rows(
        pipeline.changes().select("run_name", "id_atracacao", "row_delta"),
        [("run 1", 1, 1), ("run 1", 2, 1), ("run 3", 1, 1), ("run 3", 2, -1)],
    )


def test_cli_fetch_records_an_attempt_for_each_pending_link(spark, tmp_path):
    # The link is not HTTP, so it is recorded as failed without a network request.
    html = (
        "<select>2024</select><a href='ftp://a.example/txt/2024.zip'>Clique aqui.</a>"
    )
    write_data_folder(tmp_path, download_pages=[{"page_id": 1, "html": html}])
    pages_path = f"{tmp_path}/download_pages.parquet"
    attempts_path = f"{tmp_path}/attempts"
    assert main(["fetch", "--pages", pages_path, "--downloads", attempts_path]) == 0
    assert_same_rows(
        spark.read.parquet(attempts_path).select("ano_pasta", "http_status"),
        [(2024, None)],
    )


def test_cli_list_and_query(spark, sample_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "join_key_audit: Measure" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "join_key_audit",
                "--data",
                sample_dir,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4


def test_cli_query_persists_job_tables_only_to_a_new_directory(
    spark, odd_dir, tmp_path
):
    def run_query(name, output):
        path_args = ["--data", odd_dir, "--output", f"{tmp_path}/{output}"]
        return main(["query", name, *path_args, "--keep", f"{tmp_path}/kept"])

    assert run_query("timestamp_audit", "stores-nothing") == 1
    assert run_query("port_dimension", "first") == 0
    assert run_query("port_dimension", "second") == 1
    persisted_ports = StoredTable(spark, f"{tmp_path}/kept/ports").read()
    assert_same_rows(persisted_ports, spark.read.parquet(f"{tmp_path}/first").collect())
