"""Pipeline jobs. Each takes a :class:`~reeltrace.plans.run.Run`, composes operators and commits to the run's state."""
