"""Agronomic rules for zone classification, input intensities and anomaly root causes.

The expressions reference the columns of a harvest record or scenario by name.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, expr, try_divide, when

from sheafline.functions.numbers import finite_or_null

ZONES = ("intensive", "balanced", "arid")


class ZoneClassificationRule(NamedTuple):
    """SQL predicates for the intensive and arid zones, checked in order; defaults to balanced."""

    intensive: str
    arid: str

    def zone(self, labels: Sequence = ZONES) -> Column:
        """Return the row's zone label. The three ``labels`` must follow the order of ``ZONES``."""
        intensive, balanced, arid = labels
        return (
            when(expr(self.intensive), intensive)
            .when(expr(self.arid), arid)
            .otherwise(balanced)
        )


# Zone rules for persona naming, request scoring, advisories and the zone view.
PERSONA_RULE = ZoneClassificationRule(
    "annual_rainfall >= 1800 AND fertilizer >= 500000",
    "annual_rainfall < 800 OR fertilizer < 50000",
)
SCORING_RULE = ZoneClassificationRule(
    "annual_rainfall >= 1800 AND fertilizer >= 400000",
    "annual_rainfall < 750 OR fertilizer < 30000",
)
ADVISORY_RULE = ZoneClassificationRule(
    "annual_rainfall > 1800", "annual_rainfall < 750"
)
VIEW_RULE = ZoneClassificationRule("crop_yield > 40", "annual_rainfall < 800")

# Possible root causes of an anomalous record and their SQL predicates, in reporting order.
ROOT_CAUSES = {
    "Extreme Fertilizer Over-Application": "fertilizer_per_ha > 600",
    "Severe Nutrient Deprivation": "fertilizer_per_ha < 5 AND area > 50",
    "Pesticide Toxicity Hazard": "pesticide_per_ha > 10",
    "Catastrophic Drought Stress": "annual_rainfall < 400",
    "Extreme Flood / Waterlogging": "annual_rainfall > 3500",
    "Suspicious Yield Outlier (Reporting Error)": "crop_yield > 150",
    "Total Crop Failure": "crop_yield <= 0.05",
}


def compute_input_intensities() -> dict[str, Column]:
    """Compute fertilizer and pesticide per hectare; null if undefined (e.g. zero area)."""
    return {
        f"{name}_per_ha": finite_or_null(try_divide(name, "area"))
        for name in ("fertilizer", "pesticide")
    }


def identify_root_causes() -> Column:
    """Return the matching root causes. Requires the intensity columns; nulls never match a rule."""
    return array_compact(
        array(*(when(expr(rule), cause) for cause, rule in ROOT_CAUSES.items()))
    )
