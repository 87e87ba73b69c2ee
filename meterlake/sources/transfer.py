"""Copy published Parquet files byte for byte, preserving names, types and footers exactly."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meterlake.functions.quoting import quoted_glob
from meterlake.session import run_concurrently
from meterlake.sources.storage import Storage

# A task loads files up to this size fully into memory to copy them. Larger files are copied in chunks, which is slower.
TASK_COPY_BYTES = 256 << 20

_PARQUET_MAGIC = "PAR1"


def copy_parquet(spark: SparkSession, source: str, folder: str) -> str:
    """Copy a Parquet file, or a directory of part files, into a new ``folder`` and return the path of the copy.

    Raises an error if the footer of the copy cannot be read.
    """
    storage = Storage(spark)
    target_path = f"{folder}/copy"
    source = storage.qualified(source)
    parts = (
        [f"/{name}" for name in storage.data_files(source)]
        if storage.entry(source).is_folder
        else [""]
    )
    sizes = dict(
        zip(
            parts,
            run_concurrently(
                spark, lambda part: storage.entry(source + part).size, parts
            ),
        )
    )
    if not parts or not all(sizes.values()):
        raise OSError(f"{source} is empty, or has an empty part")
    part_numbers = {part: number for number, part in enumerate(parts)}
    small_parts = {
        part: number
        for part, number in part_numbers.items()
        if sizes[part] <= TASK_COPY_BYTES
    }
    if small_parts:
        _copy_in_tasks(
            spark,
            {source + part: number for part, number in small_parts.items()},
            f"{folder}/parts",
        )

    def finalize_part(part: str) -> None:
        staging_dir = f"{folder}/parts/part={part_numbers[part]}"
        if part not in small_parts:
            _copy_in_chunks(spark, source + part, staging_dir)
        [staged_file] = storage.entries(staging_dir)
        if staged_file.size != sizes[part]:
            raise OSError(f"{source + part} is not a complete Parquet file")
        storage.move(staged_file.path, target_path + part)

    run_concurrently(spark, finalize_part, parts)
    storage.parquet_column_names(target_path)
    return target_path


def _copy_in_tasks(spark: SparkSession, numbers: dict[str, int], folder: str) -> None:
    """Copy each file by writing it as a single text record under ``folder/part=NUMBER``.

    Spark has no binary sink, but its text sink writes each row verbatim followed by a line separator. Every Parquet
    file ends with the same four magic bytes, so they serve as that separator.
    """
    files_df = spark.read.format("binaryFile").load(
        [quoted_glob(path) for path in numbers]
    )
    part_number = F.map_from_arrays(
        F.lit(list(numbers)), F.lit(list(numbers.values()))
    )[F.col("path")]
    is_complete = F.substring(
        "content", -len(_PARQUET_MAGIC), len(_PARQUET_MAGIC)
    ) == F.lit(_PARQUET_MAGIC.encode())
    line = F.when(
        is_complete,
        F.substring("content", 1, F.length("content") - len(_PARQUET_MAGIC)).cast(
            "string"
        ),
    )
    incomplete_error = F.raise_error(
        F.concat("path", F.lit(" is not a complete Parquet file"))
    )
    lines_df = files_df.select(
        part_number.alias("part"), line.otherwise(incomplete_error).alias("line")
    )
    lines_df.write.partitionBy("part").text(
        folder, compression="none", lineSep=_PARQUET_MAGIC
    )


def _copy_in_chunks(spark: SparkSession, path: str, folder: str) -> None:
    """Copy a file of any size to a single file in ``folder``, using the last Parquet magic byte as the line separator.

    The file may be read as several splits in no guaranteed order, so the task sorts the lines to restore their order.
    """
    line_sep = _PARQUET_MAGIC[-1]
    df = spark.read.text(quoted_glob(path), lineSep=line_sep)
    indexed_df = df.select(
        "value",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("line_number"),
    )
    sorted_df = (
        indexed_df.coalesce(1)
        .sortWithinPartitions("file_block_start", "line_number")
        .select("value")
    )
    sorted_df.write.option("maxRecordsPerFile", 0).text(
        folder, compression="none", lineSep=line_sep
    )
