"""DataFrame -> DataFrame operators over panels."""
