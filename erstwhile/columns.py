"""Reserved column names and operation codes."""

# Row version validity
VALID_FROM = "valid_from"
VALID_TO = "valid_to"
PERIOD = (VALID_FROM, VALID_TO)
IS_CURRENT = "is_current"

# Period during which a version was known, in bitemporal history
KNOWN_FROM = "known_from"
KNOWN_TO = "known_to"
KNOWN_PERIOD = (KNOWN_FROM, KNOWN_TO)

# Change feeds
OP = "op"
CHANGE_SEQ = "change_seq"
CHANGED_AT = "changed_at"
RECEIVED_AT = "received_at"
TXN_ID = "txn_id"

# Rejection reason for a row excluded from a write; null for valid rows.
REASON = "reason"

# Values of OP. Inserts and updates are both upserts; COMMIT and ROLLBACK appear only in logs.
INSERT = "I"
UPDATE = "U"
DELETE = "D"
COMMIT = "C"
ROLLBACK = "R"
WRITES = (INSERT, UPDATE, DELETE)
