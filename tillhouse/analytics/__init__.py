"""Business analytics implemented as DataFrame transformations over raw invoice lines and warehouse tables."""
