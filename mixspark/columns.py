"""Column roles and typed schemas of the weekly marketing-mix input.

The staged input is one wide row per week of a delivered file: a week, twenty media
channels, the KPI (orders), two controls, two non-media treatments and two lineage
columns, plus the series the row belongs to.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The twenty media channels, in input-table order (index 0-19). brand_spend (17) is
# also the week's total budget.
CHANNELS = (
    "asa_app",
    "bing_display",
    "bing_search",
    "dv360_display",
    "dv360_display_or_olv",
    "facebook_social",
    "google_display",
    "google_display_or_olv",
    "google_search",
    "linkedin_social",
    "meta_app",
    "reddit_social",
    "snapchat_social",
    "taptica_app",
    "twitter_social",
    "commissions_affiliate",
    "placement_affiliate",
    "brand_spend",
    "redbox_app",
    "liftoff_app",
)

BUDGET = "brand_spend"
KPI = "orders"
CONTROLS = ("news_anomaly", "holiday_flag")
TREATMENTS = ("sale_flag", "emails_total")
# Covariates in the order the model uses them: controls, then treatments.
COVARIATES = CONTROLS + TREATMENTS
TIME = "week_start"

# Channel columns of the published run record, grouped by kind as the metrics table
# declares them.
RECORD_CHANNELS = (
    "ASA_APP",
    "META_APP",
    "LIFTOFF_APP",
    "TAPTICA_APP",
    "REDBOX_APP",
    "GOOGLE_SEARCH",
    "BING_SEARCH",
    "GOOGLE_DISPLAY_OR_OLV",
    "DV360_DISPLAY_OR_OLV",
    "BING_DISPLAY",
    "DV360_DISPLAY",
    "GOOGLE_DISPLAY",
    "COMMISSIONS_AFFILIATE",
    "PLACEMENT_AFFILIATE",
    "LINKEDIN_SOCIAL",
    "TWITTER_SOCIAL",
    "FACEBOOK_SOCIAL",
    "SNAPCHAT_SOCIAL",
    "REDDIT_SOCIAL",
    "BRAND_SPEND",
)
RECORD_METRICS = ("MAPE", "R_SQUARED", "WMAPE", "TRAIN_TIME")

MEDIA_TYPE = T.DecimalType(18, 2)
COUNT_TYPE = T.DecimalType(38, 0)


def _input_fields() -> list[T.StructField]:
    fields = [T.StructField("WEEK_START", T.DateType())]
    fields += [T.StructField(c.upper(), MEDIA_TYPE) for c in CHANNELS]
    fields += [
        T.StructField("ORDERS", COUNT_TYPE),
        T.StructField("NEWS_ANOMALY", COUNT_TYPE),
        T.StructField("HOLIDAY_FLAG", COUNT_TYPE),
        T.StructField("SALE_FLAG", COUNT_TYPE),
        T.StructField("EMAILS_TOTAL", MEDIA_TYPE),
        T.StructField("LOAD_DT", T.TimestampType()),
        T.StructField("SOURCE_FILE", T.StringType()),
        T.StructField("SERIES_ID", T.StringType()),
    ]
    return fields


# Typed schema of the staged input table (29 nullable columns).
INPUT_SCHEMA = T.StructType(_input_fields())
INPUT_COLUMNS = tuple(f.name for f in INPUT_SCHEMA.fields)
MEDIA_COLUMNS = tuple(c.upper() for c in CHANNELS)
# The 25 value columns checked for nulls: media, KPI, controls and treatments.
VALUE_COLUMNS = MEDIA_COLUMNS + ("ORDERS", "NEWS_ANOMALY", "HOLIDAY_FLAG", "SALE_FLAG", "EMAILS_TOTAL")
FLAG_COLUMNS = ("NEWS_ANOMALY", "HOLIDAY_FLAG", "SALE_FLAG")

RUN_RECORD_SCHEMA = T.StructType(
    [T.StructField("RUN_ID", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in RECORD_METRICS + RECORD_CHANNELS]
    + [T.StructField("LOAD_TIMESTAMP", T.TimestampType())]
)


@dataclass(frozen=True)
class ColumnRoles:
    """Which column plays which part in the model, as the fit and reports read them."""

    time: str = TIME
    media: tuple[str, ...] = CHANNELS
    media_spend: tuple[str, ...] = tuple(f"{c}_spend" for c in CHANNELS)
    treatments: tuple[str, ...] = TREATMENTS
    controls: tuple[str, ...] = CONTROLS
    kpi_type: str = "non_revenue"
    kpi: str = KPI

    def as_dict(self) -> dict:
        return {
            "default_time_column": self.time,
            "media_cols": list(self.media),
            "media_spend_cols": list(self.media_spend),
            "non_media_treatment_cols": list(self.treatments),
            "control_cols": list(self.controls),
            "kpi_type": self.kpi_type,
            "default_kpi_column": self.kpi,
        }

    @classmethod
    def from_dict(cls, d: dict) -> "ColumnRoles":
        return cls(
            time=d["default_time_column"],
            media=tuple(d["media_cols"]),
            media_spend=tuple(d["media_spend_cols"]),
            treatments=tuple(d["non_media_treatment_cols"]),
            controls=tuple(d["control_cols"]),
            kpi_type=d["kpi_type"],
            kpi=d["default_kpi_column"],
        )


@dataclass(frozen=True)
class ModelSpec:
    """Fixed parts of the model: carry-over length, Hill slope, interval level, grain."""

    max_lag: int = 8
    slope: float = 1.0
    level: float = 0.9
    train_fraction: float = 0.8
    mroi_step: float = 0.01
    multipliers: tuple[float, ...] = field(default_factory=lambda: tuple(round(0.2 * i, 1) for i in range(11)))

    @property
    def lower_q(self) -> float:
        return round((1.0 - self.level) / 2.0, 10)

    @property
    def upper_q(self) -> float:
        return round(1.0 - (1.0 - self.level) / 2.0, 10)
