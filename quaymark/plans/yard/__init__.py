"""Container yard plans: requests, the container master and its event log, occupancy, maintenance and slots."""
