SELECT v.* EXCLUDE (record_no, number_of_virtual_threads, cpu_threads, siblings), d.options
FROM vm_inventory v JOIN device_options d ON d.device_name = v.virtual_device
