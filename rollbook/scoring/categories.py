"""One-hot encoding that stores fitted categories in a DataFrame to support high cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import running_total
from rollbook.runtime import get_shuffle_partitions, materialize_as_parquet
from rollbook.scoring.training import SET_COLUMN, TrainingSets

UNSEEN_INDEX = -1


@dataclass(frozen=True)
class OneHot:
    """One binary input per training category, sorted. Unseen categories encode as all zeros.

    ``terms`` holds each input's ``feature``, ``category``, name (``term``) and ``term_index``.
    ``spans`` maps each feature to its range of term indexes.
    """

    terms: DataFrame
    spans: Mapping[str, range]
    missing_category: str

    @classmethod
    def fit_each(
        cls, sets: TrainingSets, columns: Sequence[str], missing_category: str
    ) -> list[OneHot]:
        """Fit one encoder per training set."""
        categories = sets.stacked.select(
            SET_COLUMN, _explode_categories(columns, missing_category)
        ).distinct()
        terms = running_total(
            categories, [SET_COLUMN], ["place", "category"], F.lit(1)
        ).select(
            SET_COLUMN,
            "feature",
            "category",
            F.concat_ws("_", "feature", "category").alias("term"),
            F.col("before").cast("int").alias("term_index"),
        )
        terms = materialize_as_parquet(terms, "categories")
        sizes = {
            row[:2]: row[2]
            for row in terms.groupBy(SET_COLUMN, "feature").count().collect()
        }

        def build_encoder(set_index: int) -> OneHot:
            offsets = accumulate(
                (sizes.get((set_index, name), 0) for name in columns), initial=0
            )
            spans = {
                name: range(*span) for name, span in zip(columns, pairwise(offsets))
            }
            return cls(
                terms.filter(F.col(SET_COLUMN) == set_index).drop(SET_COLUMN),
                spans,
                missing_category,
            )

        return [build_encoder(set_index) for set_index in sets.numbers]

    def as_rows(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return one row per id and ``term``, with its ``term_index`` and 0/1 ``term_value``."""
        # Salt the join key, since ``feature`` has only a few distinct values.
        num_salts = get_shuffle_partitions(df.sparkSession)
        salt = F.pmod(F.hash(id_column), F.lit(num_salts)).alias("_piece")
        salted = df.select(
            id_column,
            salt,
            _explode_categories(list(self.spans), self.missing_category),
        )
        terms = self.terms.withColumn(
            "_piece", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        value = (
            (salted["category"] == terms["category"]).cast("int").alias("term_value")
        )
        joined = salted.join(terms, ["feature", "_piece"])
        return joined.select(id_column, "term", "term_index", value)

    def indexed(self, df: DataFrame, id_column: str) -> DataFrame:
        """Replace each categorical value with its term index, or ``UNSEEN_INDEX`` if unseen."""
        for name in self.spans:
            lookup = self.terms.filter(F.col("feature") == name)
            lookup = lookup.select(
                F.col("category").alias(name), F.col("term_index").alias("_index")
            )
            filled = df.withColumn(name, F.coalesce(name, F.lit(self.missing_category)))
            joined = lookup_join(filled, lookup, name, [id_column], "left")
            df = joined.withColumn(
                name, F.coalesce("_index", F.lit(UNSEEN_INDEX))
            ).drop("_index")
        return df

    def apply(self, df: DataFrame, id_column: str) -> DataFrame:
        """Replace each categorical feature with its sparse one-hot vector."""
        names = list(self.spans)
        if not names:
            return df
        level_cols, vector_cols = (
            [f"_{prefix}_{name}" for name in names] for prefix in ("level", "vector")
        )
        indexed = self.indexed(df, id_column).select(
            "*", *map(self._level, names, level_cols)
        )
        encoder = OneHotEncoder(
            inputCols=level_cols, outputCols=vector_cols, dropLast=True
        ).fit(indexed)
        encoded = encoder.transform(indexed).drop(*names, *level_cols)
        return encoded.withColumnsRenamed(dict(zip(vector_cols, names, strict=True)))

    def _level(self, name: str, alias: str) -> Column:
        """Return the category's level. Unseen categories get the last, which the encoder drops."""
        span = self.spans[name]
        level = F.when(F.col(name) == UNSEEN_INDEX, len(span)).otherwise(
            F.col(name) - span.start
        )
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(span) + 1}}
        return level.alias(alias, metadata=metadata)


def _explode_categories(columns: Sequence[str], missing_category: str) -> Column:
    """Explode columns into rows of ``place`` (column index), ``feature`` and ``category``."""
    structs = (
        F.struct(F.lit(index), F.lit(name), F.coalesce(name, F.lit(missing_category)))
        for index, name in enumerate(columns)
    )
    array_type = "array<struct<place: int, feature: string, category: string>>"
    return F.inline(F.array(*structs).cast(array_type))
