"""DataFrame -> DataFrame operators; each one is a lazy plan fragment."""
