"""Writers: single text files, per-run output folders and staged bulk loads."""
