"""Migrate a lakehouse to a new location and table format, leaving the source data intact."""

import logging
from dataclasses import replace

from meterlake.lakehouse.layout import Lakehouse
from meterlake.operators.keyed import require_same_rows
from meterlake.session import run_concurrently
from meterlake.sources.catalog import unregister_table
from meterlake.sources.storage import Storage
from meterlake.sources.tables import Table

log = logging.getLogger(__name__)


def migrate(lake: Lakehouse, root: str, table_format: str) -> Lakehouse:
    """Copy all stored tables and saved views to a new ``root`` and return the lakehouse to use for future loads.

    Types, partitions and load receipts are preserved, so no file is loaded twice afterwards. Catalog entries are
    repointed only after every copy is verified against its source. Landing files and stream checkpoints are not copied.
    """
    storage = Storage(lake.spark)
    old_root, new_root = (
        f"{storage.qualified(path)}/" for path in (lake.settings.root, root)
    )
    if old_root.startswith(new_root) or new_root.startswith(old_root):
        raise ValueError(
            "the copy needs a root of its own, apart from that of the original"
        )

    def copy_table(source: Table) -> None:
        path = new_root + storage.qualified(source.path).removeprefix(old_root)
        target = replace(source, path=path, name=None, format=table_format)
        target.copy_from(source)
        require_same_rows(
            source.read(), target.read(), f"copying {source.path} to {table_format}"
        )

    source_tables = lake.stored_tables()
    run_concurrently(lake.spark, Table.recover, source_tables)
    run_concurrently(lake.spark, copy_table, source_tables)

    target_lake = Lakehouse(
        lake.spark, replace(lake.settings, root=root, table_format=table_format)
    )
    if lake.settings.database:
        for table in source_tables:
            unregister_table(lake.spark, table.name, table.path)
        target_lake.register()
        if views := lake.saved_views():
            target_lake.save_views(views)
    log.info("moved %d tables to %s as %s", len(source_tables), root, table_format)
    return target_lake
