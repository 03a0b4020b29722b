"""Reports for dashboards and analysts, built on the staging relations and marts."""
