"""Exceptions raised by grantlake."""


class LakeError(RuntimeError):
    """Raised when a job cannot continue safely."""


class AuditError(LakeError):
    """Raised when staged rows fail an audit check and are not published."""
