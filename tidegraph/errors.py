"""Exceptions caused by invalid input, which callers may want to catch."""


class InvalidVerticesError(ValueError):
    """Vertex ids are null or duplicated, or a vertex program changed the set of ids."""


class RejectedLinesError(ValueError):
    """A load in strict mode encountered lines that cannot be parsed."""


class NegativeCycleError(ValueError):
    """A negative-weight cycle is reachable from a seed, so shortest distances are undefined."""


class UnwritableIdsError(ValueError):
    """A result contains ids that cannot be written as text lines, and no quarantine path was given."""
