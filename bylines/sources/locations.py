"""Storage locations for collections: a directory of files or any data source with a Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MONGODB = "mongodb"


@dataclass(frozen=True)
class Location:
    """A Spark data source format with its options and, for file-based sources, a path."""

    path: str | None = None
    format: str = "parquet"
    # Excluded from repr because connection strings may contain passwords.
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, location: "Location | str") -> "Location":
        """Convert a Parquet table path to a ``Location``, or return an existing ``Location`` unchanged."""
        return location if isinstance(location, Location) else cls(location)

    @property
    def is_columnar(self) -> bool:
        """Whether the format is columnar, so reads can skip unneeded columns."""
        return self.format in ("parquet", "orc")

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Load the collection, using the source's schema unless ``schema`` is given."""
        return spark.read.load(self.path, self.format, schema, **self.options)

    def write(self, df: DataFrame, mode: str, **options: str) -> None:
        """Write a DataFrame with the given Spark save mode."""
        df.write.format(self.format).mode(mode).options(
            **{**self.options, **options}
        ).save(self.path)


def mongodb_collection(
    host: str, database: str, collection: str, port: int = 27017
) -> Location:
    """Return a MongoDB collection's location, preferring secondary reads. Requires MongoDB Spark connector 10."""
    uri = f"mongodb://{host}:{port}/?readPreference=secondaryPreferred"
    return Location(
        None,
        MONGODB,
        {"connection.uri": uri, "database": database, "collection": collection},
    )
