SELECT DISTINCT device_name AS virtual_device, physical_device,
       if(device_name IN (SELECT virtual_device FROM valid_declarations), 'declaration', 'discovery')
           AS placed_by
FROM mixed_placements
