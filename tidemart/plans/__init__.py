"""Model plans: staging, star schema, marts, reports, builds and refreshes."""
