"""DataFrame -> DataFrame operators of the tracker."""
