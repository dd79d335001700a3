-- Health survey with null and missing-value tokens written as '' in text columns.
SELECT
  CASE WHEN source_file IS NULL OR source_file IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE source_file END AS source_file,
  line_no,
  CASE WHEN district IS NULL OR district IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE district END AS district,
  CASE WHEN subcounty IS NULL OR subcounty IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE subcounty END AS subcounty,
  CASE WHEN parish IS NULL OR parish IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE parish END AS parish,
  CASE WHEN village IS NULL OR village IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE village END AS village,
  CASE WHEN health_facility_name IS NULL OR health_facility_name IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE health_facility_name END AS health_facility_name,
  CASE WHEN health_center_level IS NULL OR health_center_level IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE health_center_level END AS health_center_level,
  CASE WHEN ownership IS NULL OR ownership IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE ownership END AS ownership,
  CASE WHEN officer_in_charge IS NULL OR officer_in_charge IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE officer_in_charge END AS officer_in_charge,
  CASE WHEN oic_phone_number IS NULL OR oic_phone_number IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE oic_phone_number END AS oic_phone_number,
  CASE WHEN oic_email IS NULL OR oic_email IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE oic_email END AS oic_email,
  CASE WHEN immunization_services_yn IS NULL OR immunization_services_yn IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE immunization_services_yn END AS immunization_services_yn,
  CASE WHEN maternal_and_child_health_services_yn IS NULL OR maternal_and_child_health_services_yn IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE maternal_and_child_health_services_yn END AS maternal_and_child_health_services_yn,
  CASE WHEN laboratory_yn IS NULL OR laboratory_yn IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE laboratory_yn END AS laboratory_yn,
  CASE WHEN delivery_room_yn IS NULL OR delivery_room_yn IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE delivery_room_yn END AS delivery_room_yn,
  CASE WHEN gate_yn IS NULL OR gate_yn IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE gate_yn END AS gate_yn,
  CASE WHEN inpatient_ward_yn IS NULL OR inpatient_ward_yn IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE inpatient_ward_yn END AS inpatient_ward_yn,
  CASE WHEN functional_backup_power_yn IS NULL OR functional_backup_power_yn IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE functional_backup_power_yn END AS functional_backup_power_yn,
  CASE WHEN hand_washing_facilities_yn IS NULL OR hand_washing_facilities_yn IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE hand_washing_facilities_yn END AS hand_washing_facilities_yn,
  CASE WHEN laboratory_assistants IS NULL OR laboratory_assistants IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE laboratory_assistants END AS laboratory_assistants,
  CASE WHEN laboratory_technicians IS NULL OR laboratory_technicians IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE laboratory_technicians END AS laboratory_technicians,
  CASE WHEN medical_officers IS NULL OR medical_officers IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE medical_officers END AS medical_officers,
  CASE WHEN nursing_assistants IS NULL OR nursing_assistants IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE nursing_assistants END AS nursing_assistants,
  CASE WHEN clinical_officers IS NULL OR clinical_officers IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE clinical_officers END AS clinical_officers,
  CASE WHEN enrolled_midwives IS NULL OR enrolled_midwives IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE enrolled_midwives END AS enrolled_midwives,
  CASE WHEN nursing_officers IS NULL OR nursing_officers IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE nursing_officers END AS nursing_officers,
  CASE WHEN vhtschws IS NULL OR vhtschws IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE vhtschws END AS vhtschws,
  CASE WHEN comprehensive_enrolled_nurse IS NULL OR comprehensive_enrolled_nurse IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE comprehensive_enrolled_nurse END AS comprehensive_enrolled_nurse,
  CASE WHEN enrolled_nurses IS NULL OR enrolled_nurses IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE enrolled_nurses END AS enrolled_nurses,
  CASE WHEN health_information_assistants IS NULL OR health_information_assistants IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE health_information_assistants END AS health_information_assistants,
  CASE WHEN main_water_supply IS NULL OR main_water_supply IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE main_water_supply END AS main_water_supply,
  CASE WHEN type_of_toilets IS NULL OR type_of_toilets IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE type_of_toilets END AS type_of_toilets,
  CASE WHEN health_facility_photo IS NULL OR health_facility_photo IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE health_facility_photo END AS health_facility_photo,
  CASE WHEN geo_points IS NULL OR geo_points IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE geo_points END AS geo_points,
  CASE WHEN geo_points_latitude IS NULL OR geo_points_latitude IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE geo_points_latitude END AS geo_points_latitude,
  CASE WHEN geo_points_longitude IS NULL OR geo_points_longitude IN ('nan', 'NaN', 'Nan', 'None') THEN '' ELSE geo_points_longitude END AS geo_points_longitude,
  geo_points_altitude,
  geo_points_precision
FROM health_survey
