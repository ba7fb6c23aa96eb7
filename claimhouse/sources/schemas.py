"""Source table schemas. All columns are nullable, no key is unique and rows may be duplicated."""

CLAIMS = "claimdetail"
CHARGE_LINES = "claimchargedetail"
REMITTANCES = "eobdetail"
FACILITIES = "facilitydetail"

# Required columns and their declared types for each source table, in schema order.
SOURCE_COLUMNS = {
    CLAIMS: {
        "claimid": "bigint",
        "providerid": "bigint",
        "patient_key": "string",
        "uniquepatient_key": "string",
        "billeddate": "timestamp_ntz",
        "importdate": "date",
        "totalcharges": "decimal(18,2)",
        "estamtdue": "decimal(18,2)",
        "attendingphysiciannpi": "string",
        "renderingprovidernpi": "string",
        "attendingphysiciantaxonomy": "string",
        "admissiontype": "string",
        "admissionsource": "string",
    },
    CHARGE_LINES: {
        "claimid": "bigint",
        "units": "string",
        "charges": "decimal(18,2)",
    },
    REMITTANCES: {
        "claimid": "bigint",
        "eobpayerid": "string",
        "eobpayername": "string",
        "paidamount": "decimal(18,2)",
        "totaladjustmentamount": "decimal(18,2)",
        "lastmodifieddate": "string",
    },
    FACILITIES: {
        "providerid": "bigint",
        "bedsize": "int",
        "hospitaltype": "string",
        "teachingstatus": "string",
        "region": "string",
        "geographicclassification": "string",
        "facilityzip": "string",
    },
}


def declared_schema(table: str) -> str:
    """Return the table's schema as DDL, for readers that cannot infer one, such as streams."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SOURCE_COLUMNS[table].items()
    )
