"""Composition of reference SQL texts: run one query over the result of another."""


def over(name: str, inner: str, outer: str) -> str:
    """``outer`` evaluated with table ``name`` replaced by the result of ``inner``."""
    return f"WITH {name} AS ({inner}) SELECT * FROM ({outer})"
