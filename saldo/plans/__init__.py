"""The bank's business logic as DataFrame transformations. These functions publish no output."""
