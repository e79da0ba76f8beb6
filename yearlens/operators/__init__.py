"""DataFrame operators shared by the jobs: headers, current versions, series, statistics."""
