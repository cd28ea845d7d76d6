"""DataFrame-to-DataFrame operators over notices."""
