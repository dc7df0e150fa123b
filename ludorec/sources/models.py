"""Save and load factor models, which are stored as three tables in one directory."""

from pyspark.sql import SparkSession

from ludorec.operators.scoring import FactorModels
from ludorec.runtime.files import Location
from ludorec.sources.tables import read_table, table_path
from ludorec.sources.versions import Commit, VersionedFolder

TABLES = ("model_trials", "player_factors", "game_factors")


def read_models(spark: SparkSession, data_dir: str) -> FactorModels:
    """Read factor models from the three model tables in ``data_dir``."""
    return FactorModels(*(read_table(spark, data_dir, name) for name in TABLES))


def save_models(models: FactorModels, root: Location) -> None:
    """Commit all three tables as one new version, so that readers never mix two training runs."""
    store = VersionedFolder(root)
    version = store.next_version()
    for name, df in zip(TABLES, models.as_stored()):
        df.write.parquet(table_path(store.folder(version).uri, name))
    store.commit(Commit([version]))


def load_models(root: Location) -> FactorModels:
    """Load the latest models that ``save_models`` committed under ``root``."""
    return read_models(root.spark, VersionedFolder(root).current().uri)
