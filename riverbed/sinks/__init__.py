"""Writers: keyed tables merged in place, rolling file archives, line files."""
