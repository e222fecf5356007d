"""Declared schemas and constraints of the election tables.

Every table is stored as Parquet under one folder, one file or directory per
table.  The schema is fixed and declared here; nothing is inferred.  Parquet
enforces no constraint, so the constraints are declared as data below and
checked by :mod:`rankcount.operators.integrity`.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _contacts() -> list[StructField]:
    return [
        StructField("contact_title", StringType()),
        StructField("contact_name", StringType()),
        StructField("contact_email", StringType()),
        StructField("contact_phone", StringType()),
    ]


def _place(kind: str) -> StructType:
    return StructType(
        [
            StructField("id", LongType()),
            StructField(f"{kind}_name", StringType()),
            StructField(f"{kind}_description", StringType()),
            *_contacts(),
        ]
    )


SCHEMAS: dict[str, StructType] = {
    "state_area": _place("state"),
    "county": _place("county"),
    "city": _place("city"),
    "party": StructType(
        [
            StructField("id", LongType()),
            StructField("party_name", StringType()),
            StructField("party_ballot_label", StringType()),
        ]
    ),
    "election": StructType(
        [
            StructField("id", LongType()),
            StructField("earlyvotingbegin", DateType()),
            StructField("earlyvotingend", DateType()),
            StructField("poll_date", DateType()),
            StructField("ballotingclosed", BooleanType()),
        ]
    ),
    "office": StructType(
        [
            StructField("id", LongType()),
            StructField("office_name", StringType()),
            StructField("county_id", LongType()),
            StructField("city_id", LongType()),
            StructField("state_id", LongType()),
            StructField("positions_num", IntegerType()),
            StructField("election_id", LongType()),
        ]
    ),
    "office_in_election": StructType(
        [
            StructField("id", LongType()),
            StructField("office_id", LongType()),
            StructField("election_id", LongType()),
            StructField("quantity", IntegerType()),
        ]
    ),
    "candidate": StructType(
        [
            StructField("id", LongType()),
            StructField("candidate_name", StringType()),
            StructField("candidate_email", StringType()),
            StructField("candidate_phone", StringType()),
            StructField("candidate_photo", BinaryType()),
        ]
    ),
    "candidate_oie": StructType(
        [
            StructField("id", LongType()),
            StructField("candidate_id", LongType()),
            StructField("oie_id", LongType()),
            StructField("eliminated_tf", BooleanType()),
            StructField("filed_date", DateType()),
            StructField("party_id", LongType()),
            StructField("candidate_type", StringType()),
        ]
    ),
    "ballot": StructType(
        [
            StructField("id", LongType()),
            StructField("voter_id", LongType()),
            StructField("precinctinfo", StringType()),
            StructField("cast_timestamp", TimestampNTZType()),
        ]
    ),
    "ballot_pref": StructType(
        [
            StructField("id", LongType()),
            StructField("ballot_id", LongType()),
            StructField("preference_num", IntegerType()),
            StructField("candidate_oie_id", LongType()),
        ]
    ),
}

# Stored results of a count: one row per candidacy and round.
RESULT_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("candidate_oie_id", LongType()),
        StructField("voting_round", IntegerType()),
        StructField("votesreceived", LongType()),
        StructField("pctvotesforoffice", DecimalType(8, 5)),
    ]
)

# Earlier counts of a contest, and the results each of them stored.
COUNT_RUN_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("oie_id", LongType()),
        StructField("counted_at", TimestampNTZType()),
    ]
)
COUNT_RESULT_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("count_run_id", LongType()),
        StructField("candidate_oie_id", LongType()),
        StructField("voting_round", IntegerType()),
        StructField("votesreceived", LongType()),
        StructField("pctvotesforoffice", DecimalType(8, 5)),
    ]
)

# A ballot arriving for an open election: one record per ballot and contest,
# ``ranking`` lists candidacies from first choice down.
FEED_SCHEMA = StructType(
    [
        StructField("ballot_id", LongType()),
        StructField("oie_id", LongType()),
        StructField("ranking", ArrayType(LongType())),
        StructField("precinctinfo", StringType()),
        StructField("cast_timestamp", TimestampNTZType()),
    ]
)

# The tables that make up one stored snapshot, in dependency order.
STORED_TABLES = [
    "state_area",
    "county",
    "city",
    "party",
    "election",
    "office",
    "office_in_election",
    "candidate",
    "candidate_oie",
    "ballot",
    "ballot_pref",
]

# Declared references: (referring table, column, target table).  Each points at
# the target's ``id``; a NULL reference passes.
FOREIGN_KEYS = [
    ("office", "county_id", "county"),
    ("office", "city_id", "city"),
    ("office", "state_id", "state_area"),
    ("office_in_election", "office_id", "office"),
    ("office_in_election", "election_id", "election"),
    ("candidate_oie", "candidate_id", "candidate"),
    ("candidate_oie", "party_id", "party"),
    ("candidate_oie", "oie_id", "office_in_election"),
    ("ballot_pref", "ballot_id", "ballot"),
    ("ballot_pref", "candidate_oie_id", "candidate_oie"),
]

# Declared unique keys: (table, rule, key columns).  A key holding a NULL
# never collides with another.
UNIQUE_KEYS = [
    ("office_in_election", "uk_contest", ["election_id", "office_id"]),
    ("party", "uk_label", ["party_ballot_label"]),
    ("candidate_oie", "uk_candidacy", ["oie_id", "candidate_id"]),
    ("ballot_pref", "uk_mark", ["ballot_id", "candidate_oie_id"]),
]

# Columns declared NOT NULL besides the ids.
REQUIRED_COLUMNS = [
    ("election", "ballotingclosed"),
    ("office_in_election", "election_id"),
    ("candidate", "candidate_name"),
    ("party", "party_name"),
    ("party", "party_ballot_label"),
    ("candidate_oie", "eliminated_tf"),
    ("candidate_oie", "filed_date"),
]

# Declared text length limits (characters, trailing spaces not counted).
LENGTH_LIMITS = [
    ("state_area", "state_name", 80),
    ("state_area", "state_description", 80),
    ("state_area", "contact_title", 80),
    ("state_area", "contact_name", 80),
    ("state_area", "contact_email", 200),
    ("state_area", "contact_phone", 80),
    ("county", "county_name", 80),
    ("county", "county_description", 80),
    ("county", "contact_title", 80),
    ("county", "contact_name", 80),
    ("county", "contact_email", 200),
    ("county", "contact_phone", 80),
    ("city", "city_name", 80),
    ("city", "city_description", 80),
    ("city", "contact_title", 80),
    ("city", "contact_name", 80),
    ("city", "contact_email", 200),
    ("city", "contact_phone", 80),
    ("office", "office_name", 80),
    ("candidate", "candidate_name", 200),
    ("candidate", "candidate_email", 200),
    ("candidate", "candidate_phone", 80),
    ("party", "party_name", 80),
    ("party", "party_ballot_label", 20),
    ("candidate_oie", "candidate_type", 20),
]

# Allowed candidacy types; NULL also passes.
CANDIDATE_TYPES = ["printed", "write-in"]

# Column defaults applied when a loaded file lacks the column.
DEFAULTS = [
    ("office_in_election", "quantity", 1),
    ("candidate_oie", "candidate_type", "printed"),
]

# Counting reads ranks 1 to this number only.
MAX_RANK = 11

# Voter ids continue a sequence that starts here.
FIRST_VOTER_ID = 111
