"""Jobs composed from the operators: ingest, shortlist, screening cycles, replays, feed export."""
