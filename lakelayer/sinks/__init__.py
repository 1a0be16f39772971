"""Writers: table creation, partition overwrites, staged upserts and CSV reports."""
