"""Coaching tips for a scored scenario, formatted with the scenario's metric values."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, format_string, lit, struct, when

# Maps metric and grade to a title and an advice template with a placeholder for the metric value.
_TIPS = {
    "annual_rainfall": {
        "low": (
            "Moisture Management",
            "%.1f mm of rain is too little; irrigate or mulch.",
        ),
        "high": (
            "Drainage Advisory",
            "%.1f mm of rain will leave water standing; raise the beds.",
        ),
        "normal": (
            "Precipitation Balance",
            "%.1f mm of rain needs no special measures.",
        ),
    },
    "fertilizer_per_ha": {
        "low": (
            "Nutrient Deficiency",
            "%.1f kg/ha of fertilizer is little; consider more.",
        ),
        "high": (
            "Nutrient Optimization",
            "%.1f kg/ha of fertilizer is much; give it in parts.",
        ),
        "normal": (
            "Nutrient Efficiency",
            "%.1f kg/ha of fertilizer is in the usual range.",
        ),
    },
    "predicted_yield": {
        "high": (
            "Yield Outlook",
            "%.2f t/ha is a large harvest; arrange storage and transport.",
        ),
        "normal": (
            "Yield Growth",
            "Improved seed is the likeliest way beyond %.2f t/ha.",
        ),
    },
}


class TipRule(NamedTuple):
    """Grades a metric as 'low' or 'high' if strictly outside its thresholds, otherwise 'normal'.

    ``formula`` is the SQL expression for a derived metric that is not a scenario column.
    """

    figure: str
    lower: float | None
    upper: float | None
    formula: str | None = None

    def value(self) -> Column:
        """Return the metric value."""
        return expr(self.formula or self.figure)

    def grade(self) -> Column:
        """Return the grade; null if the metric is null, or is not low and ``upper`` is None."""
        value = self.value()
        return (
            when(value < self.lower, "low")
            .when(value > self.upper, "high")
            .when(value <= self.upper, "normal")
        )

    def tip(self) -> Column:
        """Return a struct with the ``title`` and ``advice`` for the grade."""

        def format_tip(title: str, template: str) -> Column:
            advice = format_string(template, self.value())
            return struct(lit(title).alias("title"), advice.alias("advice"))

        grade = self.grade()
        tips = _TIPS[self.figure].items()
        return coalesce(*(when(grade == name, format_tip(*tip)) for name, tip in tips))


_FERTILIZER_RATE_SQL = "fertilizer / greatest(1, area)"

# Tip rules for request scoring, the dashboard view and personas.
RULE_SETS = {
    "scoring": {
        "rain": TipRule("annual_rainfall", 700, 2200),
        "nutrient": TipRule("fertilizer_per_ha", 35, 250, _FERTILIZER_RATE_SQL),
        "yield": TipRule("predicted_yield", None, 40),
    },
    "view": {
        "rain": TipRule("annual_rainfall", 700, 2200),
        "nutrient": TipRule("fertilizer_per_ha", 30, 250, _FERTILIZER_RATE_SQL),
        "yield": TipRule("predicted_yield", None, None),
    },
    "persona": {
        "rain": TipRule("annual_rainfall", 700, 2500),
        "nutrient": TipRule(
            "fertilizer_per_ha", 40, 300, "fertilizer / if(area > 0, area, NULL)"
        ),
        "yield": TipRule("predicted_yield", None, 50),
    },
}
