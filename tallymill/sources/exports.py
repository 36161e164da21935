"""Plain-file exports for consumers that cannot read stored tables and their commits."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from tallymill.sources.files import Folder, ScratchFolder


def replace_export(
    spark: SparkSession, output_dir: str, name: str, write: Callable[[str], None]
) -> str:
    """Call `write` on a staging folder, move it to `<output_dir>/<name>`, and return that path.

    The path never exposes a partial export. The previous export is archived under the next version
    number in `<name>_earlier`. The path is briefly absent between the two renames; if the job fails
    at that point, a rerun restores it.
    """
    output_folder = Folder(spark, output_dir)
    staging_folder = ScratchFolder(spark, output_folder / "_drafts")
    try:
        write(staging_folder / name)
        if name in output_folder:
            last_version = max(
                map(int, output_folder.names(f"{name}_earlier")), default=0
            )
            output_folder.move(
                name, output_folder / f"{name}_earlier/{last_version + 1:06d}"
            )
        staging_folder.move(name, output_folder / name)
    finally:
        staging_folder.remove()
    return output_folder / name
