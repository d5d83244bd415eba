"""Exceptions for metering job failures that require operator action."""


class MeteringError(Exception):
    """Base class for all edgemeter errors."""


class MalformedBatchError(MeteringError):
    """A batch contains a malformed message, and strict mode does not allow quarantining it."""


class OffsetOutOfRangeError(MeteringError):
    """A ledger offset is outside the range retained by the broker."""


class LedgerConflictError(MeteringError):
    """A batch's starting offsets do not match the ledger, so the entire batch was rejected."""


class UnreadMessagesError(MeteringError):
    """A batch would advance the ledger past retained messages that it has not read."""


class ConcurrentCommitError(MeteringError):
    """Another writer changed the data that a commit was about to replace."""


class TotalsMismatchError(MeteringError):
    """The written totals do not match the expected totals, so the write was not committed."""
