"""Column names and measure choices shared by every operator.

The panel has one row per (location, date). Measures are the published case
and death counts; indicators are per-place attributes repeated on every daily
row.
"""

from __future__ import annotations

ENTITY = "location"
GROUP = "continent"
TIME = "date"

# Aggregate rows published among the places; left out of rankings, indicator
# lists and clustering, kept in plain slices.
PSEUDO_LOCATIONS = ("World", "International")

MEASURES = (
    "total_cases",
    "new_cases",
    "new_cases_smoothed",
    "total_deaths",
    "new_deaths",
    "new_deaths_smoothed",
    "total_cases_per_million",
    "new_cases_per_million",
    "new_cases_smoothed_per_million",
    "total_deaths_per_million",
    "new_deaths_per_million",
    "new_deaths_smoothed_per_million",
)

# The fifteen per-place indicators, in the feed's column order.
INDICATORS = (
    "population",
    "population_density",
    "median_age",
    "aged_65_older",
    "aged_70_older",
    "gdp_per_capita",
    "extreme_poverty",
    "cardiovasc_death_rate",
    "diabetes_prevalence",
    "female_smokers",
    "male_smokers",
    "handwashing_facilities",
    "hospital_beds_per_thousand",
    "life_expectancy",
    "human_development_index",
)

# Indicator columns a ranking or profile may name: the policy index plus the
# fifteen indicators.
INDICATOR_CHOICES = ("stringency_index",) + INDICATORS

ECONOMIC = ("gdp_per_capita", "extreme_poverty", "human_development_index")
DEMOGRAPHIC = (
    "population",
    "population_density",
    "median_age",
    "aged_65_older",
    "aged_70_older",
    "life_expectancy",
)

DEFAULT_CLUSTER_FEATURES = (
    "total_deaths_per_million",
    "gdp_per_capita",
    "hospital_beds_per_thousand",
)


def measure_pair(smoothed: bool = False, totals: bool = False, relative: bool = False) -> tuple[str, str]:
    """Resolve the (cases, deaths) column pair chosen by the three flags.

    ``totals`` overrides ``smoothed``; ``relative`` switches to the
    per-million version of whichever pair is chosen. Eight flag settings give
    six distinct pairs.
    """
    if totals:
        cases, deaths = "total_cases", "total_deaths"
    elif smoothed:
        cases, deaths = "new_cases_smoothed", "new_deaths_smoothed"
    else:
        cases, deaths = "new_cases", "new_deaths"
    if relative:
        cases, deaths = cases + "_per_million", deaths + "_per_million"
    return cases, deaths


def check_indicator(indicator: str) -> str:
    if indicator not in INDICATOR_CHOICES:
        raise ValueError(f"unknown indicator {indicator!r}; expected one of {INDICATOR_CHOICES}")
    return indicator
