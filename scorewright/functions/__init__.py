"""Column expressions shared by the jobs: token splitting, strict integers, rendering, arithmetic."""

__all__ = [
           ]
