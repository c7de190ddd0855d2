"""Writers: the record log, the post table and the quarantine table."""
