"""DataFrame -> DataFrame steps of the sync and invoicing flows."""
