"""Color expressions for displaying risk levels and scores in dashboards."""

from watchpost.functions.scores import score_to_level
from watchpost.functions.sql import map_lookup
from watchpost.policy import LEVEL_THRESHOLDS, LOWEST_LEVEL

# Dashboard palette: chart, badge background and badge text colors for each risk level.
LEVEL_COLORS = {
    "Critical": "#E24B4A",
    "High": "#EF9F27",
    "Medium": "#639922",
    "Low": "#378ADD",
}
BADGE_BACKGROUND_COLORS = {
    "Critical": "#FCEBEB",
    "High": "#FAEEDA",
    "Medium": "#EAF3DE",
    "Low": "#E6F1FB",
}
BADGE_TEXT_COLORS = {
    "Critical": "#A32D2D",
    "High": "#854F0B",
    "Medium": "#3B6D11",
    "Low": "#185FA5",
}
DEFAULT_LEVEL_COLOR = "#888780"


def single_value_or_null(column: str) -> str:
    """Aggregate a column to the value shared by all rows in the group, or null if they differ."""
    is_single_value = f"count({column}) = count(*) AND min({column}) = max({column})"
    return f"if({is_single_value}, min({column}), NULL)"


def risk_level_color(level: str) -> str:
    """Return the color for a risk level, or gray if the level is null or unknown."""
    return map_lookup(level, LEVEL_COLORS, DEFAULT_LEVEL_COLOR)


def risk_level_badge(level: str) -> dict[str, str]:
    """Return a level's ``badge_background`` and ``badge_text`` colors, or nulls for a null level."""
    return {
        "badge_background": map_lookup(level, BADGE_BACKGROUND_COLORS),
        "badge_text": map_lookup(level, BADGE_TEXT_COLORS),
    }


def risk_score_color(score: str) -> str:
    """Return the color for a score's risk level. Null scores use the lowest level's color."""
    return map_lookup(
        score_to_level(score, LEVEL_THRESHOLDS),
        LEVEL_COLORS,
        LEVEL_COLORS[LOWEST_LEVEL],
    )
