"""Default screening configuration. Each value can be overridden by an argument or an input table."""

REPORT_YEAR = 2024
FIRST_COMPLETE_YEAR = 2017
TOP_GOODS = 20

# A risk list row is flagged when any of these columns exactly equals the marker.
FORCED_LABOR_FLAGS = ("forced_labor", "forced_child_labor")
FLAG_MARKER = "X"

# Maps each reported bloc to its groups in the membership table. EEA here includes Switzerland.
BLOCS = {"EU": ("EU",), "EEA": ("EU", "EFTA")}

# ISO3 codes of the members of each group.
GROUP_MEMBERS = {
    "EU": (
        "AUT",
        "BEL",
        "BGR",
        "HRV",
        "CYP",
        "CZE",
        "DNK",
        "EST",
        "FIN",
        "FRA",
        "DEU",
        "GRC",
        "HUN",
        "IRL",
        "ITA",
        "LVA",
        "LTU",
        "LUX",
        "MLT",
        "NLD",
        "POL",
        "PRT",
        "ROU",
        "SVK",
        "SVN",
        "ESP",
        "SWE",
    ),
    "EFTA": ("ISL", "LIE", "NOR", "CHE"),
}

# ISO3 codes for normalized names that published risk lists spell differently from the country tables.
# "domincan republic" is a known typo in the source data.
ALIAS_OVERRIDES = {
    "bolivia": "BOL",
    "burma": "MMR",
    "democratic republic of the congo": "COD",
    "domincan republic": "DOM",
    "dominican republic": "DOM",
    "north korea": "PRK",
    "russia": "RUS",
    "taiwan": "TWN",
    "vietnam": "VNM",
}
