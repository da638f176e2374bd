"""Read well-formed CSV files with a header as strings, and export results to CSV."""

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weekloom.sources.folders import Folder
from weekloom.sources.scratch import materialize, create_scratch_folder, scratch_scope

MALFORMED_LINE_COLUMN = "_malformed_line"

# Quotes inside a field are escaped by doubling, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Setting nullValue to a marker that never occurs makes the reader keep "" as an empty string,
# while an unquoted empty field is still read as null.
_UNUSED_NULL_MARKER = "\uffff\uffff"

_EXPORT_FILE_TEMPLATE = "weekloom-{:07d}.csv"
_EXPORT_FILE_GLOB = f"weekloom-{'[0-9]' * 7}.csv"
_STATUS = "_STATUS"
_MOVES_AT_ONCE = 16
# Fields may contain line breaks, so the files are not splittable. Cap their size to keep reads parallel.
_ROWS_PER_FILE = 250_000


class IncompleteExportError(FileNotFoundError):
    """Raised when a location does not contain the complete set of files from a single run."""


def read_text_csv(
    spark: SparkSession, path: str, delimiter: str = ",", multi_line: bool = False
) -> DataFrame:
    """Read all columns as strings and empty fields as null. Mismatched headers across files fail the read.

    The added `MALFORMED_LINE_COLUMN` holds the raw line if its field count differs from the header's.
    `multi_line` allows line breaks in quoted fields, but makes the files unsplittable.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, sep=delimiter, enforceSchema=False
    )
    schema = reader.csv(path).schema.add(MALFORMED_LINE_COLUMN, "string")
    # Disable column pruning, which prevents the parser from detecting a wrong field count.
    return (
        reader.schema(schema)
        .options(columnNameOfCorruptRecord=MALFORMED_LINE_COLUMN, columnPruning=False)
        .csv(path)
    )


def read_plain_csv(spark: SparkSession, path: str, layout: StructType) -> DataFrame:
    """Read an export like an external tool, using only the quoting rules and schema. Empty strings become null."""
    return (
        spark.read.schema(layout)
        .options(**_CSV_OPTIONS, lineSep="\n", multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def _read_export_status(folder: Folder) -> tuple[str, dict[str, int]]:
    """Return the run label and the file sizes by name from the folder's _STATUS manifest."""
    header, *entries = map(str.split, folder.text(_STATUS).splitlines())
    return header[-1], {name: int(size) for name, size in entries}


def _move_files(source: Folder, target: Folder, new_names: Mapping[str, str]) -> None:
    if new_names:
        target.make()
        with ThreadPoolExecutor(_MOVES_AT_ONCE) as pool:
            list(
                pool.map(
                    lambda name: target.take(source / name, new_names[name]), new_names
                )
            )


def _write_files(
    rows: DataFrame, scratch_dir: Folder, min_files: int, single_file: bool
) -> Folder:
    """Write the rows to a new folder, pad it to `min_files` with header-only files, and return the folder."""
    data_dir = scratch_dir / "rows"
    header_dir = scratch_dir / "header"
    output_df, rows_per_file = (
        (rows.repartition(1), 0) if single_file else (rows, _ROWS_PER_FILE)
    )
    output_df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=rows_per_file
    ).csv(data_dir.path)
    num_missing = min_files - len(data_dir.names("*.csv"))
    if num_missing > 0:
        rows.limit(0).write.options(**_CSV_OPTIONS, lineSep="\n").csv(header_dir.path)
        header = header_dir.text(header_dir.names("*.csv")[0])
        for index in range(num_missing):
            data_dir.put(f"spare-{index}.csv", header)
    return data_dir


class CsvExport:
    """A folder of CSV files with headers, published so that readers find either one complete run or no folder.

    A run first *stages* its files in a hidden sibling folder, writing the _STATUS manifest last. The previous export
    stays live during staging. The run then *switches*: the export folder is renamed to a hidden path, its files are
    replaced by the staged files of the same names, and it is renamed back. Every step is a rename and can be
    resumed, so the next run completes an interrupted switch.

    Unrelated files in the folder are preserved. Each run writes at least as many files as the previous one, padding
    with header-only files, so no stale data remains. The exception is a single-file export after a multi-file one,
    which moves the extra files unchanged to `leftovers`. Assumes a single writer and atomic directory renames.
    Readers that may overlap with a switch should use `snapshot`, or compare _STATUS before and after reading.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._work = self.folder.beside("_{}.export")
        self._staged = self._work / "staged"
        self._out_of_sight = self._work / "switching"
        self._surplus = self._work / "surplus"

    def replace(
        self, rows: DataFrame, single_file: bool = False, label: str | None = None
    ) -> None:
        """Replace the export by staging the rows and then publishing them."""
        self.stage(rows, single_file, label)
        self.switch()

    @scratch_scope()
    def stage(
        self, rows: DataFrame, single_file: bool = False, label: str | None = None
    ) -> None:
        """Write the rows to staging in parallel. With `single_file`, only the final write runs as a single task.

        Any previously staged export is published first. The write is skipped if the export then has this `label`.
        """
        if label is not None and label.split() != [label]:
            raise ValueError(f"a label is one word, not {label!r}")
        self.switch()
        if self.folder.is_file():
            raise FileExistsError(
                f"{self.folder.path} is a file, but an export is a folder"
            )
        if self.folder.holds(_STATUS):
            if _read_export_status(self.folder) == (
                label,
                self.folder.file_sizes(_EXPORT_FILE_GLOB),
            ):
                return
        elif untracked_files := self.folder.names(_EXPORT_FILE_GLOB):
            raise FileExistsError(
                f"{self.folder.path} holds {untracked_files[0]}, which no export wrote"
            )

        min_files = 1 if single_file else len(self.folder.names(_EXPORT_FILE_GLOB))
        scratch_dir = Folder(
            self.spark, create_scratch_folder(self.spark, hidden_in=self._work)
        )
        data_dir = _write_files(rows, scratch_dir, min_files, single_file)
        sizes = data_dir.file_sizes("*.csv")
        new_names = {
            part: _EXPORT_FILE_TEMPLATE.format(index)
            for index, part in enumerate(sorted(sizes))
        }
        _move_files(data_dir, self._staged, new_names)
        manifest = "".join(
            f"{name} {sizes[part]}\n" for part, name in new_names.items()
        )
        # Labels can be reused, so the run ID keeps each run's manifest unique.
        run_id = uuid.uuid4().hex
        data_dir.put(_STATUS, f"complete {run_id} {label or run_id}\n{manifest}")
        self._staged.take(data_dir / _STATUS, _STATUS)

    def switch(self) -> None:
        """Publish the staged export or resume an interrupted switch. Do nothing if neither is pending."""
        hidden = self._out_of_sight
        if hidden.exists() and self.folder.exists():
            raise FileExistsError(
                f"{self.folder.path} was made anew during a switch; the export is in {hidden.path}"
            )
        if self._staged.holds(_STATUS):
            _, manifest = _read_export_status(self._staged)
            if self.folder.exists():
                self.folder.move_to(hidden)
            surplus_dir = self._surplus / uuid.uuid4().hex
            _move_files(
                hidden,
                surplus_dir,
                {
                    name: name
                    for name in hidden.names(_EXPORT_FILE_GLOB) - manifest.keys()
                },
            )
            _move_files(
                self._staged,
                hidden,
                {name: name for name in self._staged.names() & manifest.keys()},
            )
            hidden.take(self._staged / _STATUS, _STATUS)
        if hidden.exists():
            self._require_whole(hidden)
            hidden.move_to(self.folder)

    def leftovers(self) -> list[str]:
        """List the folders a retention policy may delete between runs: surplus files and output of killed runs."""
        return [
            (self._work / name).path
            for name in self._work.names("{surplus,_weekloom-*}")
        ]

    def _require_whole(self, folder: Folder) -> None:
        if not folder.holds(_STATUS) or _read_export_status(folder)[
            1
        ] != folder.file_sizes(_EXPORT_FILE_GLOB):
            raise IncompleteExportError(
                f"{folder.path} holds no complete export; a run that was stopped must be repeated"
            )

    def read(self, layout: StructType) -> DataFrame:
        """Read the export, keeping empty strings distinct from null. The files must match _STATUS exactly."""
        self._require_whole(self.folder)
        reader = self.spark.read.schema(layout).options(
            **_CSV_OPTIONS,
            lineSep="\n",
            multiLine=True,
            nullValue=_UNUSED_NULL_MARKER,
            mode="FAILFAST",
        )
        return reader.csv(self.folder.path, pathGlobFilter=_EXPORT_FILE_GLOB)

    def snapshot(self, layout: StructType, attempts: int = 3) -> DataFrame:
        """Return a consistent snapshot of one run, isolated from concurrent and later exports.

        `read` opens files lazily, so its tasks may run on either side of a switch. This method copies the rows to
        scratch space and retries if another run was published meanwhile. Raises `IncompleteExportError` if that
        happens on all `attempts`, or if a switch is in progress when an attempt starts.
        """
        for _ in range(attempts):
            initial_status = self._run_in_force()
            try:
                df = materialize(self.read(layout))
            except (PySparkException, Py4JJavaError):
                if self._run_in_force() == initial_status:
                    raise
            else:
                if (
                    initial_status is not None
                    and self._run_in_force() == initial_status
                ):
                    return df
        raise IncompleteExportError(
            f"{self.folder.path} was replaced during each of {attempts} attempts to read it"
        )

    def _run_in_force(self) -> str | None:
        return self.folder.text(_STATUS) if self.folder.holds(_STATUS) else None


def export(rows: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Replace the export at `path` and read it back."""
    csv_export = CsvExport(rows.sparkSession, path)
    csv_export.replace(rows, single_file)
    return csv_export.read(rows.schema)
