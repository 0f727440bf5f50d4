"""Column-level helpers: each takes and returns a ``Column`` so it composes inside ``select``."""
