"""The input tables of a data folder, each a Parquet file or folder named `<table>.parquet`."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quayline import schemas
from quayline.storage import escape_glob_path

_FILES_SCHEMA = "file_path string, modified_at timestamp_ntz, file_bytes binary"


def _received(layout: schemas.Layout) -> str:
    columns = ", ".join(f"{field.name} {field.type}" for field in layout)
    return f"{columns}, ano_pasta int, recebido_em timestamp_ntz"


TABLE_SCHEMAS = {
    "atracacao": _received(schemas.CALLS),
    "tempos_atracacao": _received(schemas.DURATIONS),
    "paralisacao": _received(schemas.STOPPAGES),
    "carga": _received(schemas.CARGO),
    "carga_conteinerizada": _received(schemas.CONTENTS),
    "download_pages": (
        "page_id bigint, site string, url string, saved_at timestamp_ntz, html string"
    ),
    "archive_downloads": (
        "download_id bigint, site string, ano_pasta int, url string, fetched_at timestamp_ntz, "
        "http_status int, file_bytes binary"
    ),
    "landing_files": _FILES_SCHEMA,
    "curated_files": _FILES_SCHEMA,
    "other_subject_files": _FILES_SCHEMA,
}


class Tables:
    """Input tables in a data folder. Explicit schemas avoid a schema inference job on read.

    The five subject tables contain the subject's columns, followed by `ano_pasta` (source year
    folder) and `recebido_em` (ingestion timestamp).
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir

    def read(self, table: str) -> DataFrame:
        path = escape_glob_path(f"{self._data_dir}/{table}.parquet")
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)

    @cached_property
    def calls(self) -> DataFrame:
        """Port calls."""
        return self.read("atracacao")

    @cached_property
    def durations(self) -> DataFrame:
        """Reported waiting and operating hours for port calls."""
        return self.read("tempos_atracacao")

    @cached_property
    def stoppages(self) -> DataFrame:
        """Work stoppages during port calls."""
        return self.read("paralisacao")

    @cached_property
    def cargo(self) -> DataFrame:
        """Cargo movements."""
        return self.read("carga")

    @cached_property
    def contents(self) -> DataFrame:
        """Container contents for cargo movements."""
        return self.read("carga_conteinerizada")

    @cached_property
    def pages(self) -> DataFrame:
        """Saved copies of each site's download page."""
        return self.read("download_pages")

    @cached_property
    def downloads(self) -> DataFrame:
        """Archive download attempts, each for one site and year."""
        return self.read("archive_downloads")

    @cached_property
    def landing_files(self) -> DataFrame:
        """Raw files from the extracted year folders."""
        return self.read("landing_files")

    @cached_property
    def curated_files(self) -> DataFrame:
        """Exported fact files staged for loading."""
        return self.read("curated_files")

    @cached_property
    def other_subject_files(self) -> DataFrame:
        """Additional files from the year folders: cargo by location and occupancy rates."""
        return self.read("other_subject_files")
