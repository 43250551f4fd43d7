"""Train-fitted preprocessing: clip, impute, scale and one-hot encode.

Fitting runs a handful of global aggregates over the training rows; the
fitted state is a few numbers per feature plus the municipality categories
(bounded by the number of municipalities), so it travels to the driver and
back into the plan as literals. Applying it is then a pure projection that
stays inside whole-stage code generation, on any split or new rows.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NUMERIC_FEATURES = ("tmax", "tmin", "precip", "viento", "is_feriado", "is_weekend", "mes_sin",
                    "mes_cos", "dia_sin", "dia_cos", "t_med", "t_amp", "lag_28", "has_lag_28")
WINSORIZE_COLUMNS = ("t_med", "precip", "tmax", "tmin")
CATEGORICAL_FEATURE = "municipio"
CATEGORY = "category"  # the municipality as models see it, missing ones filled
DROPPED_COLUMNS = ("fecha", "provincia", "nombre_feriado", "tipo_transporte", "tipo_feriado",
                   "linea", "empresa")
CLIP_QUANTILES = (0.01, 0.99)


def clip(x: F.Column, lo: float, hi: float) -> F.Column:
    """Null-safe clip: values below lo become lo, above hi become hi, null stays null."""
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def fit_clip_bounds(train: DataFrame, columns=WINSORIZE_COLUMNS,
                    quantiles=CLIP_QUANTILES) -> dict[str, tuple[float, float]]:
    """Interpolated quantile bounds per column; (0, 0) for a column with no values."""
    if not columns:
        return {}
    row = train.agg(*[F.percentile(F.col(c).cast("double"), list(quantiles)).alias(c)
                      for c in columns]).first()
    return {c: tuple(float(v) for v in row[c]) if row[c] is not None else (0.0, 0.0)
            for c in columns}


def apply_clip(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    present = {c: b for c, b in bounds.items() if c in df.columns}
    return df.withColumns({c: clip(F.col(c).cast("double"), lo, hi) for c, (lo, hi) in present.items()})


def fit_medians(train: DataFrame, features=NUMERIC_FEATURES) -> dict[str, float | None]:
    """Interpolated median per feature over non-null training values (None: all null)."""
    row = train.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in features]).first()
    return {c: (None if row[c] is None else float(row[c])) for c in features}


def fit_mode(train: DataFrame, column: str = CATEGORICAL_FEATURE) -> tuple[str | None, int]:
    """Most frequent non-null value (ties to the smallest) and the number of null rows."""
    row = train.agg(F.mode(column, deterministic=True).alias("v"),
                    F.count_if(F.col(column).isNull()).alias("n")).first()
    return row["v"], int(row["n"])


def fit_ranges(train: DataFrame, features) -> dict[str, tuple[float, float, float]]:
    """(min, max, scale) per feature; scale is max - min, or 1 when that is 0."""
    row = train.agg(*[F.min(F.col(c).cast("double")).alias(f"{c}__min") for c in features],
                    *[F.max(F.col(c).cast("double")).alias(f"{c}__max") for c in features]).first()
    out = {}
    for c in features:
        lo, hi = row[f"{c}__min"], row[f"{c}__max"]
        lo = 0.0 if lo is None else float(lo)
        hi = 0.0 if hi is None else float(hi)
        out[c] = (lo, hi, (hi - lo) if hi != lo else 1.0)
    return out


def fit_categories(train: DataFrame, column: str = CATEGORICAL_FEATURE) -> list[str]:
    """Sorted distinct values (code-point order); bounded by the category's cardinality."""
    return [r[0] for r in train.select(column).where(F.col(column).isNotNull())
            .distinct().orderBy(column).collect()]


@dataclass
class Preprocessing:
    """Fitted preprocessing state; ``apply`` adds a ``features`` array column."""
    clip_bounds: dict = field(default_factory=dict)
    medians: dict = field(default_factory=dict)
    ranges: dict = field(default_factory=dict)
    fill_value: str | None = None
    rows_filled: int = 0
    categories: list = field(default_factory=list)
    numeric_features: list = field(default_factory=lambda: list(NUMERIC_FEATURES))

    @property
    def kept_features(self) -> list[str]:
        return [c for c in self.numeric_features if self.medians.get(c) is not None]

    @property
    def width(self) -> int:
        return len(self.kept_features) + len(self.categories)

    def fill(self, df: DataFrame) -> DataFrame:
        """Clip and median-fill the numeric features, mode-fill the category."""
        out = apply_clip(df, self.clip_bounds)
        out = out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]))
                               for c in self.kept_features})
        if self.fill_value is not None:
            out = out.withColumn(CATEGORICAL_FEATURE,
                                 F.coalesce(F.col(CATEGORICAL_FEATURE), F.lit(self.fill_value)))
        return out

    def category_index(self, value: F.Column) -> F.Column:
        """0-based position of the filled category; -1 when it was never seen."""
        if not self.categories:
            return F.lit(-1)
        lookup = F.create_map(*[x for i, c in enumerate(self.categories)
                                for x in (F.lit(c), F.lit(i))])
        return F.coalesce(F.element_at(lookup, value), F.lit(-1))

    def feature_value(self, column: str) -> F.Column:
        """One numeric feature after clipping, median filling and min-max scaling."""
        x = F.col(column).cast("double")
        if column in self.clip_bounds:
            x = clip(x, *self.clip_bounds[column])
        x = F.coalesce(x, F.lit(self.medians[column]))
        lo, _, scale = self.ranges[column]
        return (x - F.lit(lo)) / F.lit(scale)

    def compact(self, df: DataFrame) -> DataFrame:
        """Add ``xnum`` (scaled numeric block) and ``category`` (the filled municipality).

        This is the stored and scored form: the category's name implies the one-hot block,
        so rows never carry a dense indicator array.
        """
        scaled = [self.feature_value(c) for c in self.kept_features]
        numeric = F.array(*scaled) if scaled else F.array().cast("array<double>")
        return df.withColumns({"xnum": numeric, CATEGORY: F.coalesce(
            F.col(CATEGORICAL_FEATURE), F.lit(self.fill_value).cast("string"))})

    def one_hot_from_index(self, index: F.Column) -> F.Column:
        """Dense indicator array for a category position (all zeros for -1)."""
        k = len(self.categories)
        zeros = F.array_repeat(F.lit(0.0), F.lit(k))
        if not k:
            return zeros.cast("array<double>")
        hot = F.concat(F.array_repeat(F.lit(0.0), index), F.array(F.lit(1.0)),
                       F.array_repeat(F.lit(0.0), F.lit(k - 1) - index))
        return F.when(index >= 0, hot).otherwise(zeros)

    def apply(self, df: DataFrame, output: str = "features") -> DataFrame:
        """Add the dense model matrix row as an array column; the row's own columns are untouched."""
        packed = self.compact(df)
        dense = F.concat(F.col("xnum"), self.one_hot_from_index(self.category_index(F.col(CATEGORY))))
        return packed.withColumn(output, dense).drop("xnum", CATEGORY)

    def to_json(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False)

    @classmethod
    def from_json(cls, text: str) -> "Preprocessing":
        raw = json.loads(text)
        raw["clip_bounds"] = {k: tuple(v) for k, v in raw["clip_bounds"].items()}
        raw["ranges"] = {k: tuple(v) for k, v in raw["ranges"].items()}
        return cls(**raw)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "state string").coalesce(1).write.mode(
            "overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessing":
        return cls.from_json(spark.read.schema("state string").json(path).first()["state"])


def fit_preprocessing(train: DataFrame, numeric=NUMERIC_FEATURES,
                      clip_columns=WINSORIZE_COLUMNS) -> Preprocessing:
    """Fit every stage on training rows only, each on the previous stage's output."""
    bounds = fit_clip_bounds(train, clip_columns)
    clipped = apply_clip(train, bounds)
    medians = fit_medians(clipped, numeric)
    fill_value, rows_filled = fit_mode(train)
    state = Preprocessing(clip_bounds=bounds, medians=medians, fill_value=fill_value,
                          rows_filled=rows_filled, numeric_features=list(numeric))
    filled = state.fill(train)
    state.ranges = fit_ranges(filled, state.kept_features)
    state.categories = fit_categories(filled)
    return state


def _with_train(sql: str) -> str:
    from demandlab.plans.features import TAGGED_PANEL_SQL
    return (f"WITH panel AS ({TAGGED_PANEL_SQL}),\n"
            f"train AS (SELECT * FROM panel WHERE split = 'train')\n{sql}")


_BOUNDS = ",\n".join(
    f"coalesce(quantile_cont({c}, 0.01), 0.0) AS {c}_lo, coalesce(quantile_cont({c}, 0.99), 0.0) AS {c}_hi"
    for c in WINSORIZE_COLUMNS)
_CLIPPED = ", ".join(
    f"CASE WHEN p.{c} < b.{c}_lo THEN b.{c}_lo WHEN p.{c} > b.{c}_hi THEN b.{c}_hi ELSE p.{c} END AS {c}"
    for c in WINSORIZE_COLUMNS)

# DuckDB statements of the fitted preprocessing stages.
WINSORIZE_WEATHER_SQL = _with_train(f"""
, b AS (SELECT {_BOUNDS} FROM train)
SELECT p.fecha, p.linea, p.municipio, p.recibido_en, p.split, {_CLIPPED}
FROM panel p, b""")

_CLIPPED_TRAIN = _with_train(f"""
, b AS (SELECT {_BOUNDS} FROM train),
ct AS (SELECT p.* REPLACE ({_CLIPPED}) FROM train p, b)""")

IMPUTE_MEDIAN_SQL = _CLIPPED_TRAIN + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i + 1} AS position, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median, "
    f"count({c}) = 0 AS dropped FROM ct" for i, c in enumerate(NUMERIC_FEATURES))

IMPUTE_MODE_SQL = _with_train("""
SELECT 'municipio' AS feature,
       (SELECT municipio FROM train WHERE municipio IS NOT NULL GROUP BY municipio
        ORDER BY count(*) DESC, municipio LIMIT 1) AS fill_value,
       (SELECT count(*) FROM train WHERE municipio IS NULL) AS rows_filled""")

ONE_HOT_MUNICIPIO_SQL = _with_train("""
SELECT municipio, CAST(row_number() OVER (ORDER BY municipio) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT municipio FROM train WHERE municipio IS NOT NULL)""")

_MED = {c: f"(SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) FROM ct)" for c in NUMERIC_FEATURES}

MINMAX_SCALE_SQL = _CLIPPED_TRAIN + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, min(coalesce(CAST({c} AS DOUBLE), {_MED[c]})) AS min, "
    f"max(coalesce(CAST({c} AS DOUBLE), {_MED[c]})) AS max, "
    f"CASE WHEN max(coalesce(CAST({c} AS DOUBLE), {_MED[c]})) = min(coalesce(CAST({c} AS DOUBLE), {_MED[c]})) "
    f"THEN 1.0 ELSE max(coalesce(CAST({c} AS DOUBLE), {_MED[c]})) - min(coalesce(CAST({c} AS DOUBLE), {_MED[c]})) END AS scale "
    f"FROM ct HAVING count({c}) > 0" for c in NUMERIC_FEATURES)
