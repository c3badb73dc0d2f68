"""Column descriptions for the fact and tie-out tables, stored as column comments."""

FACT_DESCRIPTIONS = {
    "settlement_event_key": "Surrogate key: the hash of the event id, which ignores its case and outer spaces.",
    "event_id": "The payment system's id of the event, exactly as sent.",
    "settlement_id": "The settlement that the event makes, reverses, charges back or adjusts.",
    "merchant_id": "The merchant to whom the money is owed.",
    "legal_entity": "The company that owned the merchant when this row was loaded; null if unknown.",
    "accounting_date": "The day on which the event is booked: the date of event_ts.",
    "currency": "Upper-case code of the currency of all amounts in the row.",
    "event_type": "What happened, in upper case: SETTLED, REVERSED, ADJUSTED or CHARGEBACK.",
    "event_ts": "When the event happened, in UTC.",
    "gross_amount": "The amount before fees, rounded to two places.",
    "fee_amount": "The fees kept from the merchant, rounded to two places.",
    "net_amount": "The amount after fees with the sign it was sent with. It is taken as given, not recomputed.",
    "signed_net_amount": "What the event adds to the merchant payable. Returns are negative; null for an unknown type.",
    "status": "The event's state when this row was loaded, which is always FINAL.",
    "source_updated_at": "When the payment system wrote the version that this row shows, in UTC.",
    "source_relation": "The source table that the event came from.",
    "source_record_fingerprint": "Hash of the source version's values, to trace the row back to it.",
    "record_hash": "Hash of the booked values, legal entity included; it changes when the booking does.",
}

TIEOUT_DESCRIPTIONS = {
    "tieout_key": "Hash of the posting date, legal entity and currency; it ignores case and outer spaces.",
    "posting_date": "The accounting date of the events and the posting date of the journal lines compared.",
    "legal_entity": "The company whose books are compared.",
    "currency": "Upper-case code of the currency of all amounts in the row; nothing is converted.",
    "settlement_net": "Sum of the signed amounts of the finalized events; 0 without any.",
    "gl_net": "Credits less debits on the merchant payable account; 0 without any.",
    "variance": "settlement_net less gl_net.",
    "absolute_variance": "The size of the variance, without its sign.",
    "variance_direction": "Which side is greater, or NO_VARIANCE.",
    "variance_pct_of_gl": "absolute_variance over the size of gl_net, not times 100; null if gl_net is 0.",
    "variance_status": "PASS if the variance is exactly 0, otherwise FAIL.",
    "reconciliation_status": "GL_ONLY or SETTLEMENT_ONLY if a side is absent, otherwise MATCHED or AMOUNT_VARIANCE.",
    "has_settlement_activity": "Whether there are dated events, even if they net to 0.",
    "has_gl_activity": "Whether there are dated journal lines, even if they net to 0.",
    "settlement_event_count": "How many finalized events were counted, with or without an amount.",
    "gl_entry_count": "How many journal lines were counted, with or without an amount.",
    "settlement_min_event_ts": "When the first of the events happened.",
    "settlement_max_event_ts": "When the last of the events happened.",
    "gl_min_created_at": "When the first of the journal lines was written.",
    "gl_max_created_at": "When the last of the journal lines was written.",
    "latest_settlement_source_updated_at": "The payment system's latest change to any of the events.",
    "latest_gl_created_at": "The ledger's latest change to any of the lines, as used in tieout_fingerprint.",
    "needs_investigation": "Whether the row is an exception, that is, anything but MATCHED.",
    "investigation_priority": "HIGH for an absent side or a large variance, MEDIUM for any other variance, else LOW.",
    "deterministic_root_cause_hint": "A fixed sentence that explains the reconciliation status.",
    "evidence_hash": "Hash of the row's grain, amounts, counts and statuses, which an auditor can recompute.",
    "latest_source_activity_at": "The later of the two sides' latest changes.",
    "tieout_fingerprint": "Hash of the grain and each side's latest change and count; it changes when the inputs do.",
    "certification_status": "FINAL once the month is signed and its exceptions are resolved, PROVISIONAL until then.",
}
