"""Input tables of the three cohorts, read by name from a folder of Parquet files.

Every table is ``<base>/<name>.parquet``.  Reading is lazy: Catalyst pushes
column pruning and filters into the Parquet scan.  Double columns have NaN
turned into NULL on entry, because downstream rules (thresholds, means,
completeness) treat a missing measurement as missing, never as a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared types of the columns each job relies on; unknown columns pass through.
TABLE_SCHEMAS: dict[str, dict[str, T.DataType]] = {
    "gene_counts": {
        "run_id": T.StringType(), "specimen_id": T.StringType(), "feature": T.StringType(),
        "count": T.LongType(), "delivered_at": T.TimestampType(),
    },
    "y_gene_counts": {
        "run_id": T.StringType(), "specimen_id": T.StringType(), "feature": T.StringType(), "count": T.LongType(),
    },
    "specimen_meta": {
        "specimen_id": T.StringType(), "individual_id": T.StringType(), "study": T.StringType(),
        "assay": T.StringType(), "tissue": T.StringType(), "brodmann_area": T.IntegerType(),
        "exclude": T.BooleanType(), "exclude_reason": T.StringType(), "notes": T.StringType(),
        "specimen_id_source": T.StringType(),
    },
    "assay_meta": {
        "specimen_id": T.StringType(), "rin": T.DoubleType(), "library_batch": T.StringType(),
        "sequencing_batch": T.StringType(), "flowcell": T.StringType(), "library_prep": T.StringType(),
        "read_length": T.IntegerType(), "is_stranded": T.StringType(), "total_reads": T.LongType(),
        "sequenced_at": T.TimestampType(), "barcode": T.StringType(),
    },
    "qc_metrics": {
        "sample": T.StringType(), "run_id": T.StringType(),
        "AlignmentSummaryMetrics__CATEGORY": T.StringType(),
        "AlignmentSummaryMetrics__PF_READS_ALIGNED": T.LongType(),
    },
    "donors": {
        "individual_id": T.StringType(), "study": T.StringType(), "projid": T.StringType(),
        "msex": T.IntegerType(), "sex": T.StringType(), "race": T.StringType(),
        "spanish": T.IntegerType(), "ethnicity": T.StringType(), "educ": T.IntegerType(),
        "age_death": T.StringType(), "apoe_genotype": T.IntegerType(), "braak": T.DoubleType(),
        "cerad": T.IntegerType(), "cogdx": T.IntegerType(), "cdr": T.DoubleType(),
        "plaque_mean": T.DoubleType(), "thal": T.IntegerType(), "pmi": T.DoubleType(),
        "diagnosis": T.StringType(), "revised_at": T.TimestampType(),
    },
    "true_ages": {
        "individual_id": T.StringType(), "age_death": T.DoubleType(),
        "age_first_ad_dx": T.DoubleType(), "age_at_visit_max": T.DoubleType(),
    },
    "autopsy_times": {"individual_id": T.StringType(), "pmi_hours": T.DoubleType()},
    "apoe_calls": {
        "individual_id": T.StringType(), "exclude": T.BooleanType(),
        "wgs_e4_dosage": T.IntegerType(), "wes_e4_dosage": T.IntegerType(),
    },
    "sample_exclusions": {
        "specimen_id": T.StringType(), "reason": T.StringType(), "list_name": T.StringType(),
    },
    "gene_annotation": {
        "ensembl_gene_id": T.StringType(), "hgnc_symbol": T.StringType(),
        "gene_biotype": T.StringType(), "chromosome_name": T.StringType(),
        "gene_length": T.LongType(), "percentage_gene_gc_content": T.DoubleType(),
    },
    "gene_panel": {"x": T.StringType()},
    "de_results": {
        "file_id": T.StringType(), "Comparison": T.StringType(), "ensembl_gene_id": T.StringType(),
        "Direction": T.StringType(), "logFC": T.DoubleType(), "CI_L": T.DoubleType(),
        "CI_R": T.DoubleType(), "AveExpr": T.DoubleType(), "t": T.DoubleType(),
        "P_Value": T.DoubleType(), "adj_P_Val": T.DoubleType(), "gene_biotype": T.StringType(),
        "chromosome_name": T.StringType(), "hgnc_symbol": T.StringType(),
        "gene_length": T.LongType(),
    },
    "artifacts": {
        "artifact_id": T.StringType(), "parent_id": T.StringType(), "name": T.StringType(),
        "version": T.IntegerType(), "created_at": T.TimestampType(),
        "used": T.ArrayType(T.StringType()), "activity": T.StringType(),
    },
}

# Columns the producers of each table guarantee to fill.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "gene_counts": ("run_id", "specimen_id", "feature", "count", "delivered_at"),
    "specimen_meta": ("specimen_id", "study", "assay", "tissue"),
    "donors": ("individual_id", "study", "revised_at"),
    "assay_meta": ("specimen_id",),
    "qc_metrics": ("sample", "run_id"),
}


class SchemaError(ValueError):
    """An input table lacks a column or carries it with an unexpected type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column (a cheap projection)."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Raise ``SchemaError`` unless the declared columns exist with compatible types.

    Integer widths may differ (an int column read where a long is declared is
    widened); anything else is an error.
    """
    declared = TABLE_SCHEMAS.get(name, {})
    actual = {f.name: f.dataType for f in df.schema.fields}
    casts = {}
    for col_name, dtype in declared.items():
        if col_name not in actual:
            raise SchemaError(f"{name}: missing column {col_name!r}")
        have = actual[col_name]
        if have == dtype:
            continue
        integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
        fractional = (T.FloatType, T.DoubleType)
        if isinstance(have, integral) and isinstance(dtype, integral + fractional):
            casts[col_name] = F.col(col_name).cast(dtype)
        elif isinstance(have, fractional) and isinstance(dtype, fractional):
            casts[col_name] = F.col(col_name).cast(dtype)
        elif isinstance(have, (T.TimestampType, T.TimestampNTZType)) and isinstance(
                dtype, (T.TimestampType, T.TimestampNTZType)):
            casts[col_name] = F.col(col_name).cast(dtype)
        else:
            raise SchemaError(f"{name}: column {col_name!r} is {have.simpleString()}, "
                              f"expected {dtype.simpleString()}")
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table, check its declared columns and turn NaN into NULL."""
    df = spark.read.parquet(table_path(base_dir, name))
    return nan_to_null(check_schema(df, name))


def null_counts(df: DataFrame, cols: tuple[str, ...] | list[str]) -> dict[str, int]:
    """Number of NULLs per column, computed in one distributed aggregation."""
    if not cols:
        return {}
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


def require_non_null(df: DataFrame, name: str, cols: tuple[str, ...] | None = None) -> None:
    """Raise ``SchemaError`` when a column promised to be filled holds NULLs."""
    cols = tuple(cols if cols is not None else REQUIRED_COLUMNS.get(name, ()))
    bad = {c: n for c, n in null_counts(df, cols).items() if n}
    if bad:
        raise SchemaError(f"{name}: NULL values in required columns {bad}")


class Tables:
    """Lazy accessor for the input tables of one folder: ``Tables(spark, d).donors``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)
