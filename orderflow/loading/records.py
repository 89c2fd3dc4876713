"""Export and load tables as CSV files, with support for multiline values."""

import logging

from pyspark.sql import DataFrame, SparkSession

from orderflow.schema import NOTES, Table
from orderflow.sources.database import Database
from orderflow.sources.records import RecordFiles, write_records
from orderflow.sources.scratch import new_scratch_path, scratch_scope
from orderflow.sources.shop import Source, open_shop

MAX_LOGGED_NAMES = 20

log = logging.getLogger(__name__)


def load_records(
    spark: SparkSession, folder: str, table: Table, target: str | None = None
) -> DataFrame:
    """Overwrite `table` in the `target` database with the CSV records under `folder`, and return the stored table.

    A file with malformed quoting, a wrong field count or an unparseable value is rejected entirely, and the
    others still load. `refused_<table>_files` lists each rejected file with its first error.
    """
    database = Database(spark, target)
    rejects_table = f"refused_{table.name}_files"
    with scratch_scope(spark):
        files = RecordFiles(spark, folder, table)
        database.replace_all({table.name: files.rows(), rejects_table: files.refusals})
    database.publish()
    for file_name, _, line_no, reason in (
        database[rejects_table].orderBy("file_name").take(MAX_LOGGED_NAMES)
    ):
        log.warning(
            "Refused %s for %s on line %d; see the table %s",
            file_name,
            reason,
            line_no,
            rejects_table,
        )
    return database[table.name]


def load_multiline_notes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Export the notes as CSV to the new folder `files`, then load them into `target`.

    Notes contain newlines, quotes and commas, so this demonstrates that the CSV round trip is lossless.
    Returns the loaded notes, which match the source exactly, including microseconds and whitespace.
    """
    folder = files or new_scratch_path(spark, "note-files")
    write_records(open_shop(spark, source)[NOTES.name], NOTES, str(folder))
    return load_records(spark, folder, NOTES, target)
