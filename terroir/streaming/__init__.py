"""Statistics kept up to date while table files arrive (Structured Streaming)."""

__all__ = [
]
