"""Writers for documents and echoed text."""
