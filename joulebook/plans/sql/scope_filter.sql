SELECT report_id, building_type, primary_property_type, reason FROM $scope_step
