"""Declared schemas of every input. All columns are nullable, so that controls can report invalid rows."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP_TYPE = TimestampNTZType()
RAW_AMOUNT_TYPE = DecimalType(18, 3)
BOOKED_AMOUNT_TYPE = DecimalType(18, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


EVENTS = "settlement_events"
JOURNAL = "journal_entries"
MERCHANTS = "merchants"

# Schemas of the three feeds as delivered by their source systems, in field order.
FEED_SCHEMAS = {
    EVENTS: _build_schema(
        event_id=TEXT,
        settlement_id=TEXT,
        merchant_id=TEXT,
        event_type=TEXT,
        event_ts=TIMESTAMP_TYPE,
        gross_amount=RAW_AMOUNT_TYPE,
        fee_amount=RAW_AMOUNT_TYPE,
        net_amount=RAW_AMOUNT_TYPE,
        currency=TEXT,
        status=TEXT,
        source_updated_at=TIMESTAMP_TYPE,
    ),
    JOURNAL: _build_schema(
        je_id=TEXT,
        posting_date=DATE,
        account=IntegerType(),
        entity=TEXT,
        debit=RAW_AMOUNT_TYPE,
        credit=RAW_AMOUNT_TYPE,
        currency=TEXT,
        memo=TEXT,
        created_at=TIMESTAMP_TYPE,
    ),
    MERCHANTS: _build_schema(
        merchant_id=TEXT,
        merchant_name=TEXT,
        legal_entity=TEXT,
        country=TEXT,
        onboarded_at=TIMESTAMP_TYPE,
        updated_at=TIMESTAMP_TYPE,
    ),
}

TABLE_SCHEMAS = {
    # The connector adds an ingestion timestamp to each feed row.
    **{
        name: StructType([*schema, StructField("landed_at", TIMESTAMP_TYPE)])
        for name, schema in FEED_SCHEMAS.items()
    },
    "extract_lines": _build_schema(
        line_id=LongType(),
        feed=TEXT,
        file_name=TEXT,
        line_no=IntegerType(),
        line_text=TEXT,
    ),
    "evidence_archive": _build_schema(
        invocation_id=TEXT,
        loaded_at=TIMESTAMP_TYPE,
        posting_date=DATE,
        legal_entity=TEXT,
        currency=TEXT,
        settlement_net=BOOKED_AMOUNT_TYPE,
        gl_net=BOOKED_AMOUNT_TYPE,
        variance=BOOKED_AMOUNT_TYPE,
        variance_status=TEXT,
        reconciliation_status=TEXT,
        has_settlement_activity=BooleanType(),
        has_gl_activity=BooleanType(),
        settlement_event_count=LongType(),
        gl_entry_count=LongType(),
        deterministic_root_cause_hint=TEXT,
        evidence_hash=TEXT,
        certification_status=TEXT,
    ),
    "materiality_thresholds": _build_schema(
        threshold_id=LongType(),
        legal_entity=TEXT,
        currency=TEXT,
        threshold_amount=BOOKED_AMOUNT_TYPE,
        set_at=TIMESTAMP_TYPE,
    ),
    "exception_resolutions": _build_schema(
        resolution_id=LongType(),
        posting_date=DATE,
        legal_entity=TEXT,
        currency=TEXT,
        root_cause=TEXT,
        note=TEXT,
        resolved_by=TEXT,
        resolved_at=TIMESTAMP_TYPE,
    ),
    "period_approvals": _build_schema(
        approval_id=LongType(),
        legal_entity=TEXT,
        period_start=DATE,
        approved_by=TEXT,
        approved_at=TIMESTAMP_TYPE,
    ),
}
