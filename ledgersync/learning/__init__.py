"""Models that suggest links, account types, income accounts and article selections."""
