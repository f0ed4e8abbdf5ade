"""Outcomes of processing a record, reported in the ``effect`` column by both batch and streaming pairing."""

COMPLETES = (
    "completes"  # matched a pending record from the other side, completing a pair
)
WAITS = "waits"  # found no pending record and becomes pending
REPLACES = "replaces"  # replaced a pending record from the same side
CANCELS = "cancels"  # a tombstone that removed a pending record from the same side
REJECTED = "rejected"  # a tombstone that found a pending record from the other side and left it unchanged
NO_EFFECT = "no_effect"  # a tombstone that found no pending record

# Records excluded from pairing.
NULL_KEY = "null_key"
UNREADABLE = "unreadable"
LATE = "late"

# Follow-up effects emitted in streaming when a record has been pending for too long.
EXPIRED = "expired"
OVERDUE = "overdue"

WAIT_START_EFFECTS = (WAITS, REPLACES)
WAIT_END_EFFECTS = (COMPLETES, REPLACES, CANCELS)
PER_RECORD_EFFECTS = (
    COMPLETES,
    WAITS,
    REPLACES,
    CANCELS,
    REJECTED,
    NO_EFFECT,
    NULL_KEY,
)
