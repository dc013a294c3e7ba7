"""Writers: day-partitioned append tables, versioned tables and report exports."""

__all__ = [
           ]
