"""Default configuration lists and lookups for the jobs, used when none are supplied."""

from __future__ import annotations

from typing import NamedTuple


class TitleRule(NamedTuple):
    """Maps titles containing `pattern` to `job_group`. Rules are tried in `rule_pos` order."""

    rule_pos: int
    pattern: str
    job_group: str


class Skill(NamedTuple):
    """A skill dictionary entry. Boosted skills are favoured in keyword ranking."""

    name: str
    cluster: str
    boosted: bool = False


UNCLASSIFIED = "Other"

# Job titles to search for. A posting that matches several terms is attributed to the first.
SEARCH_TERMS = (
    "data analyst",
    "data scientist",
    "data engineer",
    "business analyst",
    "machine learning engineer",
    "analytics engineer",
    "data specialist",
    "research analyst",
    "business intelligence analyst",
    "data architect",
    "data warehouse engineer",
    "database administrator",
)

# The search service's work schedule codes.
EMPLOYMENT_TYPES = {
    "1": "Full-Time",
    "2": "Part-Time",
    "3": "Shift Work",
    "4": "Intermittent",
    "5": "Job Share",
    "6": "On-Call",
}

# Pay periods per working year, keyed by the search service's annual and hourly pay codes.
PERIODS_PER_YEAR = {"PA": 1, "PH": 2_080}

# Postings are filtered to these locations: the fifty states and the District of Columbia.
US_STATES = (
    "Alabama",
    "Alaska",
    "Arizona",
    "Arkansas",
    "California",
    "Colorado",
    "Connecticut",
    "Delaware",
    "District of Columbia",
    "Florida",
    "Georgia",
    "Hawaii",
    "Idaho",
    "Illinois",
    "Indiana",
    "Iowa",
    "Kansas",
    "Kentucky",
    "Louisiana",
    "Maine",
    "Maryland",
    "Massachusetts",
    "Michigan",
    "Minnesota",
    "Mississippi",
    "Missouri",
    "Montana",
    "Nebraska",
    "Nevada",
    "New Hampshire",
    "New Jersey",
    "New Mexico",
    "New York",
    "North Carolina",
    "North Dakota",
    "Ohio",
    "Oklahoma",
    "Oregon",
    "Pennsylvania",
    "Rhode Island",
    "South Carolina",
    "South Dakota",
    "Tennessee",
    "Texas",
    "Utah",
    "Vermont",
    "Virginia",
    "Washington",
    "West Virginia",
    "Wisconsin",
    "Wyoming",
)

# Skills to match in descriptions. Matches are reported in this order.
SKILL_DICTIONARY = (
    Skill("python", "programming", boosted=True),
    Skill("r", "programming"),
    Skill("sql", "programming", boosted=True),
    Skill("java", "programming"),
    Skill("excel", "data tools", boosted=True),
    Skill("tableau", "data tools", boosted=True),
    Skill("power bi", "data tools", boosted=True),
    Skill("aws", "cloud / engineering", boosted=True),
    Skill("azure", "cloud / engineering"),
    Skill("snowflake", "cloud / engineering", boosted=True),
    Skill("spark", "cloud / engineering", boosted=True),
    Skill("databricks", "cloud / engineering"),
    Skill("data analysis", "analytics / ml"),
    Skill("statistics", "analytics / ml"),
    Skill("machine learning", "analytics / ml", boosted=True),
    Skill("regression", "analytics / ml"),
    Skill("forecasting", "analytics / ml"),
    Skill("data visualization", "business"),
    Skill("reporting", "business"),
    Skill("etl", "business"),
)
SKILL_NAMES = tuple(skill.name for skill in SKILL_DICTIONARY)

# Skills with a dedicated column in the feature and dashboard tables.
HEADLINE_SKILLS = ("python", "sql", "aws", "machine learning")

# Lowercase title substrings and the job group that each maps to.
TITLE_RULES = (
    TitleRule(0, "senior data engineer", "Data Engineer"),
    TitleRule(1, "data engineer", "Data Engineer"),
    TitleRule(2, "lead data engineer", "Data Engineer"),
    TitleRule(3, "manager, data engineering", "Data Engineer"),
    TitleRule(4, "senior data engineer, public company", "Data Engineer"),
    TitleRule(5, "senior data analyst", "Data Analyst"),
    TitleRule(6, "data analyst", "Data Analyst"),
    TitleRule(7, "data scientist", "Data Scientist"),
    TitleRule(8, "senior data scientist", "Data Scientist"),
    TitleRule(9, "lead data scientist", "Data Scientist"),
    TitleRule(
        10, "staff machine learning engineer, series a", "Machine Learning Engineer"
    ),
    TitleRule(11, "senior machine learning engineer", "Machine Learning Engineer"),
    TitleRule(12, "machine learning engineer", "Machine Learning Engineer"),
    TitleRule(13, "senior machine learning engineer - ai", "Machine Learning Engineer"),
    TitleRule(
        14,
        "senior mls engineer, autonomous driving startup",
        "Machine Learning Engineer",
    ),
    TitleRule(15, "senior mlops engineer", "MLOps Engineer"),
    TitleRule(16, "data architect", "Data Architect / Database"),
    TitleRule(17, "senior database administrator", "Data Architect / Database"),
    TitleRule(
        18,
        "manager, data loss prevention (dlp) engineer (symantec)",
        "Data Security Engineer",
    ),
    TitleRule(
        19,
        "principal associate, data loss prevention (dlp) engineer",
        "Data Security Engineer",
    ),
)
