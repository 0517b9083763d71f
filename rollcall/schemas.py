"""Keys and declared schemas of the raw documents and of the input, silver and gold tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()
VARIANT = VariantType()

SITTING_KEY = ["term", "sitting"]
VOTING_KEY = ["term", "sitting", "vote_id"]
MEMBER_KEY = ["term", "mp_id"]
BALLOT_KEY = [*VOTING_KEY, "mp_id"]
OPTION_KEY = [*BALLOT_KEY, "option_number"]


def struct_of(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def array_of(**fields: DataType) -> ArrayType:
    """Build an array type whose elements are structs with the given fields."""
    return ArrayType(struct_of(**fields))


def voting_keyed_struct(**fields: DataType) -> StructType:
    """Build a struct type with the voting key columns followed by the given fields."""
    return struct_of(**dict.fromkeys(VOTING_KEY, BIGINT), **fields)


# Raw documents. Numbers and booleans are declared as variants so that cleaning can distinguish a JSON
# integer from a quoted one, and so that a type mismatch in one value does not affect the others.

ROSTER_DOCUMENT_SCHEMA = array_of(
    id=VARIANT,
    firstName=STRING,
    lastName=STRING,
    birthDate=STRING,
    birthLocation=STRING,
    club=STRING,
    active=VARIANT,
    districtName=STRING,
    districtNum=VARIANT,
    educationLevel=STRING,
    numberOfVotes=VARIANT,
    voivodeship=STRING,
    profession=STRING,
)

VOTING_DOCUMENT_SCHEMA = struct_of(
    term=VARIANT,
    sitting=VARIANT,
    votingNumber=VARIANT,
    sittingDay=VARIANT,
    date=STRING,
    title=STRING,
    topic=STRING,
    description=STRING,
    kind=STRING,
    majorityType=STRING,
    majorityVotes=VARIANT,
    yes=VARIANT,
    no=VARIANT,
    abstain=VARIANT,
    notParticipating=VARIANT,
    present=VARIANT,
    totalVoted=VARIANT,
    votes=array_of(
        MP=VARIANT, club=STRING, vote=STRING, listVotes=MapType(STRING, STRING)
    ),
)

VOTING_DOCUMENT_KEYS_SCHEMA = struct_of(
    term=VARIANT, sitting=VARIANT, votingNumber=VARIANT, votes=array_of(MP=VARIANT)
)

# Schema of Spark's binaryFile data source.
BINARY_FILE_SCHEMA = struct_of(
    path=STRING, modificationTime=TimestampType(), length=BIGINT, content=BinaryType()
)

# Input tables: the flat archive, the delivered files and the source's listings.

MEMBER_FIELDS = struct_of(
    first_name=STRING,
    last_name=STRING,
    birth_date=STRING,
    birth_location=STRING,
    club=STRING,
    active=BOOLEAN,
    district_name=STRING,
    district_num=BIGINT,
    education_level=STRING,
    number_of_votes=BIGINT,
    voivodeship=STRING,
    profession=STRING,
)

RAW_FILE_SCHEMA = struct_of(file_path=STRING, landed_at=TIMESTAMP, json_text=STRING)

INPUT_SCHEMAS = {
    "members": StructType([*struct_of(term=BIGINT, mp_id=BIGINT), *MEMBER_FIELDS]),
    "votings": voting_keyed_struct(
        sitting_day=BIGINT,
        vote_date=STRING,
        title=STRING,
        topic=STRING,
        description=STRING,
        kind=STRING,
        majority_type=STRING,
        majority_vote=BIGINT,
        yes_votes=BIGINT,
        no_votes=BIGINT,
        abstain_votes=BIGINT,
        not_participating=BIGINT,
        present=BIGINT,
        total_voted=BIGINT,
        fetched_at=TIMESTAMP,
    ),
    "ballots": voting_keyed_struct(mp_id=BIGINT, club=STRING, vote=STRING),
    "list_choices": voting_keyed_struct(
        mp_id=BIGINT, club=STRING, option_number=BIGINT, vote=STRING
    ),
    "roster_files": RAW_FILE_SCHEMA,
    "voting_files": RAW_FILE_SCHEMA,
    "listings": struct_of(
        term=BIGINT,
        listed_at=TIMESTAMP,
        proceedings=array_of(number=BIGINT, votings=array_of(voting_number=BIGINT)),
    ),
    "landed_files": struct_of(file_path=STRING, size_bytes=BIGINT, landed_at=TIMESTAMP),
}

ARCHIVE_KEYS = {
    "members": MEMBER_KEY,
    "votings": VOTING_KEY,
    "ballots": BALLOT_KEY,
    "list_choices": OPTION_KEY,
}

# Silver (cleaned) tables.

HEADER_FIELDS = struct_of(
    sitting_day=BIGINT,
    date=STRING,
    title=STRING,
    topic=STRING,
    description=STRING,
    kind=STRING,
    majority_type=STRING,
    majority_vote=BIGINT,
    yes=BIGINT,
    no=BIGINT,
    abstain=BIGINT,
    not_participating=BIGINT,
    present=BIGINT,
    total_voted=BIGINT,
)

SILVER_SCHEMAS = {
    "mps": StructType(
        [
            *struct_of(person_id=STRING, mp_id=BIGINT),
            *MEMBER_FIELDS,
            *struct_of(term=BIGINT),
        ]
    ),
    "voting_meta": StructType([*voting_keyed_struct(), *HEADER_FIELDS]),
    "votes": voting_keyed_struct(
        mp_id=BIGINT,
        club_at_vote=STRING,
        vote_raw=STRING,
        vote_normalized=STRING,
        did_vote=BOOLEAN,
    ),
    "votes_on_list": voting_keyed_struct(
        mp_id=BIGINT,
        club_at_vote=STRING,
        option_number=BIGINT,
        vote_raw=STRING,
        vote_normalized=STRING,
        did_vote=BOOLEAN,
    ),
}

SILVER_KEYS = {
    "mps": MEMBER_KEY,
    "voting_meta": VOTING_KEY,
    "votes": BALLOT_KEY,
    "votes_on_list": OPTION_KEY,
}

QUARANTINE_SCHEMA = struct_of(
    doc_type=STRING, file_path=STRING, entry_index=INT, reason=STRING, raw_text=STRING
)

# Gold (analytics) tables.

GOLD_SCHEMAS = {
    "party_lines": voting_keyed_struct(
        club_at_vote=STRING,
        yes_count=BIGINT,
        no_count=BIGINT,
        abstain_count=BIGINT,
        absent_count=BIGINT,
        present_count=BIGINT,
        other_count=BIGINT,
        voted_count=BIGINT,
        total_count=BIGINT,
        max_votes=BIGINT,
        cohesion_voted=DOUBLE,
        cohesion_all=DOUBLE,
        n_max_categories=INT,
        party_line_simple=STRING,
        party_line_strict=STRING,
    ),
    "loyalty_facts": voting_keyed_struct(
        date=STRING,
        title=STRING,
        topic=STRING,
        person_id=STRING,
        mp_id=BIGINT,
        first_name=STRING,
        last_name=STRING,
        birth_date=STRING,
        club_at_vote=STRING,
        club_end_of_term=STRING,
        district_name=STRING,
        voivodeship=STRING,
        education_level=STRING,
        profession=STRING,
        number_of_votes=BIGINT,
        vote_normalized=STRING,
        did_vote=BOOLEAN,
        party_line_simple=STRING,
        party_line_strict=STRING,
        cohesion_voted=DOUBLE,
        cohesion_all=DOUBLE,
        agrees_simple_voted=BOOLEAN,
        agrees_simple_all=BOOLEAN,
        agrees_strict_voted=BOOLEAN,
        agrees_strict_all=BOOLEAN,
    ),
    "mp_vs_all_parties": struct_of(
        person_id=STRING,
        term=BIGINT,
        club_at_vote=STRING,
        evaluated_club=STRING,
        n_agree=BIGINT,
        n_compared=BIGINT,
        n_votes_total=BIGINT,
        agreement_pct=DOUBLE,
    ),
    "mp_career": struct_of(
        person_id=STRING,
        term=BIGINT,
        mp_id=BIGINT,
        first_name=STRING,
        last_name=STRING,
        birth_date=STRING,
        voivodeship=STRING,
        education_level=STRING,
        profession=STRING,
        number_of_votes=BIGINT,
        club_end_of_term=STRING,
        n_votes_total=BIGINT,
        n_voted=BIGINT,
        n_absent=BIGINT,
        n_present_no_vote=BIGINT,
        loyalty_simple_voted_pct=DOUBLE,
        loyalty_simple_all_pct=DOUBLE,
        loyalty_strict_voted_pct=DOUBLE,
        loyalty_strict_all_pct=DOUBLE,
    ),
}

# Optional gold table: ballots from every kind of voting, enriched with member names.
VOTES_ENRICHED_SCHEMA = voting_keyed_struct(
    mp_id=BIGINT, first_name=STRING, last_name=STRING, club_at_vote=STRING, vote=STRING
)
