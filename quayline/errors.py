"""Exceptions raised by Quayline jobs."""


class QuaylineError(Exception):
    """Base class for all errors raised by this library."""


class MissingSubjectError(QuaylineError):
    """None of the selected years has a file for a required subject."""

    def __init__(self, subject: str):
        super().__init__(f"no chosen year has a file for subject {subject}")
        self.subject = subject


class IncompleteOutputError(QuaylineError):
    """A directory or table was read before any write to it had completed."""


class LoadError(QuaylineError):
    """A warehouse load failed, leaving the table unchanged."""


class StageError(QuaylineError):
    """A stage of the end-to-end run failed; `__cause__` holds the underlying error."""

    def __init__(self, stage: str):
        super().__init__(f"stage {stage} failed; later stages were not run")
        self.stage = stage
