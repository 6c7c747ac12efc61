"""Reports, audits and models over the warehouse tables, written as DataFrame transformations."""
