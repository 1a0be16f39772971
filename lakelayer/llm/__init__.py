"""Operations on text corpora: filtering, deduplication, extraction and tokenizing at scale."""
