"""The life-expectancy panel: column names, regions and the three disclosure tiers.

This is the only module that names the panel's columns.  Operators take
column names as arguments; the jobs in :mod:`panelfit.plans` pass these.
"""

from __future__ import annotations

from panelfit.operators.features import Feature, TierSpec

KEY = ("area_id", "Year")
TARGET = "Life_expectancy"
GROUP = "Country"

# The 18 figures of a panel record, in the panel's column order.
FIGURES = (
    "Life_expectancy", "Economy_status_Developing", "Economy_status_Developed",
    "Population_mln", "GDP_per_capita", "Schooling", "Infant_deaths", "Under_five_deaths",
    "Adult_mortality", "Incidents_HIV", "Alcohol_consumption", "BMI", "Hepatitis_B",
    "Polio", "Diphtheria", "Measles", "Thinness_ten_nineteen_years", "Thinness_five_nine_years",
)
INT_FIGURES = ("Economy_status_Developing", "Economy_status_Developed")
# Figures that are logged downstream, so zero is out of domain.
ZERO_INVALID = ("Population_mln", "GDP_per_capita", "Infant_deaths")
NUMERIC_COLUMNS = ("Year",) + FIGURES

# Canonical regions; Africa is the baseline level of the region dummies.
REGIONS = ("Africa", "Asia", "Central America and Caribbean", "European Union", "Middle East",
           "North America", "Oceania", "Rest of Europe", "South America")
BASELINE_REGION = "Africa"

BAND_COLUMNS = ("Adult_mortality", "Under_five_deaths", "Incidents_HIV")
N_BANDS = 10
SKEWED = ("Adult_mortality", "Infant_deaths", "Under_five_deaths", "Population_mln",
          "GDP_per_capita", "Incidents_HIV")
SKEW_SCREEN = ("Population_mln", "GDP_per_capita", "Infant_deaths", "Under_five_deaths",
               "Adult_mortality", "Incidents_HIV")
SCALED = ("Population_mln", "Schooling")
OUTSIDE_TARGET_RMSE = 1.8


def _dummy(region: str) -> Feature:
    return Feature(f"Region_{region}", "dummy", "Region", region)


def _dummies(order: tuple[str, ...]) -> tuple[Feature, ...]:
    return tuple(_dummy(r) for r in order)


MINIMAL = TierSpec(
    name="minimal",
    target=TARGET,
    features=(
        Feature("Schooling", "raw", "Schooling"),
        Feature("GDP_per_capita_log", "log", "GDP_per_capita"),
        _dummy("Asia"), _dummy("Central America and Caribbean"), _dummy("South America"),
        Feature("Year", "raw", "Year"),
        _dummy("Rest of Europe"), _dummy("European Union"), _dummy("Middle East"),
        _dummy("Oceania"), _dummy("North America"),
        Feature("Economy_status_Developing", "raw", "Economy_status_Developing"),
        Feature("GDP_per_capita", "raw", "GDP_per_capita"),
    ),
)

COARSE = TierSpec(
    name="coarse",
    target=TARGET,
    features=(
        Feature("Year", "raw", "Year"),
        Feature("Population_mln", "raw", "Population_mln"),
        Feature("Schooling", "raw", "Schooling"),
        Feature("Adult_mortality", "band", "Adult_mortality"),
        Feature("Under_five_deaths", "band", "Under_five_deaths"),
        Feature("Incidents_HIV", "band", "Incidents_HIV"),
        *_dummies(("Asia", "Central America and Caribbean", "European Union", "Middle East",
                   "North America", "Oceania", "Rest of Europe", "South America")),
        Feature("GDP_per_capita_log", "log", "GDP_per_capita"),
    ),
)

FULL = TierSpec(
    name="full",
    target=TARGET,
    features=(
        Feature("Adult_mortality", "sqrt", "Adult_mortality"),
        Feature("Under_five_deaths", "raw", "Under_five_deaths"),
        Feature("Alcohol_consumption", "raw", "Alcohol_consumption"),
        _dummy("Central America and Caribbean"), _dummy("South America"),
        Feature("Economy_status_Developing", "raw", "Economy_status_Developing"),
        Feature("BMI", "raw", "BMI"),
        Feature("Schooling", "raw", "Schooling"),
        Feature("Incidents_HIV", "raw", "Incidents_HIV"),
        _dummy("North America"),
        Feature("Infant_deaths", "log", "Infant_deaths"),
        _dummy("Oceania"), _dummy("European Union"),
        Feature("Year", "raw", "Year"),
        _dummy("Asia"),
        Feature("Population_mln", "log", "Population_mln"),
    ),
)

TIERS = {"minimal": MINIMAL, "coarse": COARSE, "full": FULL}

# The 25 candidates the full tier was selected from, in search order.
CANDIDATES = TierSpec(
    name="candidates",
    target=TARGET,
    features=(
        Feature("Year", "raw", "Year"),
        Feature("Infant_deaths", "log", "Infant_deaths"),
        Feature("Under_five_deaths", "raw", "Under_five_deaths"),
        Feature("Adult_mortality", "sqrt", "Adult_mortality"),
        Feature("Alcohol_consumption", "raw", "Alcohol_consumption"),
        Feature("Hepatitis_B", "raw", "Hepatitis_B"),
        Feature("Measles", "raw", "Measles"),
        Feature("BMI", "raw", "BMI"),
        Feature("Polio", "raw", "Polio"),
        Feature("Diphtheria", "raw", "Diphtheria"),
        Feature("Incidents_HIV", "raw", "Incidents_HIV"),
        Feature("GDP_per_capita", "raw", "GDP_per_capita"),
        Feature("Population_mln", "log", "Population_mln"),
        Feature("Thinness_ten_nineteen_years", "raw", "Thinness_ten_nineteen_years"),
        Feature("Thinness_five_nine_years", "raw", "Thinness_five_nine_years"),
        Feature("Schooling", "raw", "Schooling"),
        Feature("Economy_status_Developing", "raw", "Economy_status_Developing"),
        *_dummies(("Asia", "Central America and Caribbean", "European Union", "Middle East",
                   "North America", "Oceania", "Rest of Europe", "South America")),
    ),
)

# Columns dropped by hand from the candidates in the feature-set comparison.
MANUAL_DROPS = ("Polio", "Diphtheria", "Thinness_ten_nineteen_years", "Thinness_five_nine_years")

# The basic low-disclosure recipe: no constant, one economy flag, logged GDP.
BASIC_NO_CONST = TierSpec(
    name="basic",
    target=TARGET,
    features=(
        Feature("Year", "raw", "Year"),
        Feature("Economy_status_Developed", "raw", "Economy_status_Developed"),
        Feature("Population_mln", "raw", "Population_mln"),
        Feature("Schooling", "raw", "Schooling"),
        Feature("GDP_per_capita_log", "log", "GDP_per_capita"),
        *_dummies(("Asia", "Central America and Caribbean", "European Union", "Middle East",
                   "North America", "Oceania", "Rest of Europe", "South America")),
    ),
)

# Inputs offered to the stepwise low-disclosure recipe.
STEPWISE_LOW = TierSpec(
    name="stepwise_low",
    target=TARGET,
    features=(
        Feature("Year", "raw", "Year"),
        Feature("Economy_status_Developing", "raw", "Economy_status_Developing"),
        Feature("Economy_status_Developed", "raw", "Economy_status_Developed"),
        Feature("Population_mln", "raw", "Population_mln"),
        Feature("GDP_per_capita", "raw", "GDP_per_capita"),
        Feature("GDP_per_capita_log", "log", "GDP_per_capita"),
        Feature("Schooling", "raw", "Schooling"),
        Feature("Schooling_log", "log", "Schooling"),
        *_dummies(("Asia", "Central America and Caribbean", "European Union", "Middle East",
                   "North America", "Oceania", "Rest of Europe", "South America")),
    ),
)

ABLATION_GROUPS = {
    "core_mortality": ("Adult_mortality", "Under_five_deaths"),
    "all_mortality": ("Adult_mortality", "Under_five_deaths", "Infant_deaths"),
}

# Inputs each tier asks a requester for (besides Year, Region and Schooling).
REQUEST_NUMBERS = ("Year", "Schooling", "Economy_status_Developing", "GDP_per_capita",
                   "Population_mln", "Adult_mortality", "Under_five_deaths", "Infant_deaths",
                   "Incidents_HIV", "Alcohol_consumption", "BMI")
REQUEST_BANDS = tuple(f"{c}_band" for c in BAND_COLUMNS)
TIER_INPUTS = {
    "minimal": ("Year", "Schooling", "Economy_status_Developing", "GDP_per_capita"),
    "coarse": ("Year", "Schooling", "Population_mln", "GDP_per_capita"),
    "full": ("Year", "Schooling", "Economy_status_Developing", "Population_mln", "Adult_mortality",
             "Under_five_deaths", "Infant_deaths", "Incidents_HIV", "Alcohol_consumption", "BMI"),
}
# Request inputs that are logged (must be above 0) or rooted (at least 0).
REQUEST_POSITIVE = ("GDP_per_capita", "Population_mln", "Infant_deaths")
REQUEST_NONNEGATIVE = ("Adult_mortality",)
REQUEST_FLAGS = ("Economy_status_Developing",)
