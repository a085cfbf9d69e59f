"""Schemas and primary keys of the source tables.

Schemas are never inferred: IDs and ZIP codes are strings with leading zeros, and timestamps have
no time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE, TIME = DateType(), TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PERSON_ATTRIBUTES = {
    "last_name": TEXT,
    "first_name": TEXT,
    "nickname": TEXT,
    "person_chosen_first_name": TEXT,
    "suffix": TEXT,
    "birth_date": TIME,
    "preferred_address": TEXT,
    "directory_flag": TEXT,
    "privacy_flag": TEXT,
}

SCHEMAS = {
    "terms": schema(terms_id=TEXT, term_start_date=TIME, term_end_date=TIME),
    "student_acad_cred": schema(
        student_acad_cred_id=TEXT,
        stc_person_id=TEXT,
        stc_term=TEXT,
        stc_acad_level=TEXT,
        stc_start_date=TIME,
    ),
    "stc_statuses": schema(
        student_acad_cred_id=TEXT, pos=INT, stc_status=TEXT, stc_status_date=TIME
    ),
    "person": schema(id=TEXT, **PERSON_ATTRIBUTES),
    "person_addresses_view": schema(
        id=TEXT,
        address_id=TEXT,
        address_line1=TEXT,
        address_line2=TEXT,
        city=TEXT,
        state=TEXT,
        zip=TEXT,
        country=TEXT,
    ),
    "countries": schema(countries_id=TEXT, ctry_desc=TEXT),
    "perphone": schema(
        id=TEXT, pos=INT, personal_phone_type=TEXT, personal_phone_number=TEXT
    ),
    "student_programs": schema(student_programs_id=TEXT),
    "stpr_dates": schema(
        student_programs_id=TEXT, pos=INT, stpr_start_date=TIME, stpr_end_date=TIME
    ),
    "acad_programs": schema(
        acad_programs_id=TEXT, acpg_title=TEXT, acpg_start_date=TIME, acpg_end_date=TIME
    ),
    "directory_requests": schema(
        request_id=LONG, requester=TEXT, term=TEXT, nc_term=TEXT, as_of=TIME
    ),
    "person_changes": schema(
        change_id=LONG,
        id=TEXT,
        op=TEXT,
        changed_at=TIME,
        received_at=TIME,
        merged_into=TEXT,
        **PERSON_ATTRIBUTES,
    ),
}

# Maps the directory's ten source tables to their expected primary key columns.
DIRECTORY_TABLES = {
    "terms": ["terms_id"],
    "student_acad_cred": ["student_acad_cred_id"],
    "stc_statuses": ["student_acad_cred_id", "pos"],
    "person": ["id"],
    "person_addresses_view": ["id", "address_id"],
    "countries": ["countries_id"],
    "perphone": ["id", "pos"],
    "student_programs": ["student_programs_id"],
    "stpr_dates": ["student_programs_id", "pos"],
    "acad_programs": ["acad_programs_id"],
}


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise `SchemaError` unless `actual_schema` has all declared columns with matching types."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
